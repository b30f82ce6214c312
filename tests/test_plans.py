"""The physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from eventide.plans import coupons, enrichment, songs, vip
from eventide.sources import distinct_records, read_feed, read_table
from tests.conftest import data_root

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def data(spark):
    return os.path.join(data_root(), "sf0.01")


def test_vip_filter_and_columns_reach_the_scan(spark):
    p = plan(vip.keep_vip(read_feed(spark, data(spark), "client_feed")))
    assert "EqualTo(vip,true)" in p
    assert "record_time" not in re.search(r"ReadSchema: (struct<[^>]*>)", p).group(1)


def test_enrichment_broadcasts_the_measured_lookup(spark):
    stores = enrichment.store_side(read_table(spark, data(spark), "store_lookup"))
    sales = distinct_records(read_feed(spark, data(spark), "sale_feed").select(*enrichment.SALE_COLUMNS))
    p = plan(enrichment.route_sales(sales, stores))
    assert "BroadcastHashJoin" in p and "LeftOuter" in p


def test_interval_join_is_an_equi_join_on_product_and_bucket(spark):
    pairs = coupons.discount_pairs(read_feed(spark, data(spark), "coupon_feed"),
                                   read_feed(spark, data(spark), "purchase_feed"))
    p = plan(pairs)
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert re.search(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin) \[c_key#\d+, _lb#\d+L\]", p)


def test_counts_aggregate_by_hash_with_partial_aggregation(spark):
    p = plan(songs.artist_counts(read_feed(spark, data(spark), "song_feed")))
    assert "SortAggregate" not in p
    assert "partial_count" in p


def test_changelog_never_sorts_a_whole_artist(spark):
    p = plan(songs.artist_changelog(read_feed(spark, data(spark), "song_feed")))
    specs = re.findall(r"row_number\(\) windowspecdefinition\(([^)]*)\)", p)
    assert specs and all("_bucket" in spec for spec in specs)
    # Seconds are added up within their hour, and only hours over all of the artist's time.
    sums = re.findall(r"sum\(_size#\d+L\) windowspecdefinition\(([^)]*)\)", p)
    assert any("_wide" in spec for spec in sums)


def test_no_python_outside_the_codec(spark):
    d = data(spark)
    frames = [
        vip.keep_vip(read_feed(spark, d, "client_feed")),
        coupons.discount_pairs(read_feed(spark, d, "coupon_feed"), read_feed(spark, d, "purchase_feed")),
        songs.artist_changelog(read_feed(spark, d, "song_feed")),
        songs.artist_counts(read_feed(spark, d, "song_feed")),
        enrichment.route_sales(read_feed(spark, d, "sale_feed"), enrichment.store_side(read_table(spark, d, "store_lookup"))),
        read_feed(spark, d, "song_feed").select(F.col("artist")),
    ]
    for df in frames:
        p = plan(df)
        assert not any(node in p for node in PYTHON_NODES), p


def test_previous_value_never_sorts_a_whole_key(spark):
    p = plan(vip.vip_status_changes(spark, data(spark)))
    specs = re.findall(r"last\(vip#\d+, true\) windowspecdefinition\(([^)]*)\)", p)
    assert specs and all("_bucket" in spec for spec in specs)
