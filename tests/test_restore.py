"""Topics rebuilt from typed dumps decode to the same records again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventide.operators import decode_frames, is_tombstone, missing_field
from eventide.plans import ingest
from eventide.schemas import FEEDS
from eventide.sources import distinct_records, read_feed
from tests.conftest import data_root, rows_of_spark


@pytest.mark.parametrize("folder", ["odd"])
def test_restored_topics_decode_to_the_dumps(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    restored = ingest.restore_topics(spark, data_dir).persist()
    decoded = decode_frames(restored, ingest.registry_of(spark, data_dir)).persist()
    for feed, topic in ingest.FEED_TOPICS.items():
        names = FEEDS[feed].fieldNames()
        records = distinct_records(read_feed(spark, data_dir, feed))
        columns = ["key", *names, "partition", "offset", "record_time"]
        own = decoded.where(F.col("topic") == topic)
        assert rows_of_spark(own.where("reason is null").select(*columns)) == rows_of_spark(records.where(~missing_field(names)).select(*columns))
        assert own.where("reason = 'null_value'").count() == records.where(is_tombstone(names)).count()
    broken = ingest.invalid_feed_records(spark, data_dir).where("reason = 'missing_field'").count()
    total = sum(distinct_records(read_feed(spark, data_dir, feed)).count() for feed in FEEDS)
    assert broken and restored.count() == total - broken
