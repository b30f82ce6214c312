"""Checks on topics, against plain loops over rows built here or read from the sample tables."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.operators import (
    assign_event_time_by_topic,
    differing_values,
    interval_totals,
    offset_coverage,
    percentile_by_key,
    top_places,
)
from eventide.plans import ingest, monitoring
from eventide.sources import read_feed_stream
from tests.conftest import data_root


def test_percentile_is_a_value_of_its_key(spark):
    rng = random.Random(31)
    spreads = {"narrow": 5, "day": 86_400_000, "wide": 2**62}
    rows = [(k, rng.randrange(-s, s)) for k, s in spreads.items() for _ in range(301)] + [("one", -7), ("none", None), (None, 3)]
    df = spark.createDataFrame(rows, "k STRING, v BIGINT")
    by_key = defaultdict(list)
    for k, v in rows:
        if k is not None and v is not None:
            by_key[k].append(v)
    for percent in (1, 50, 99, 100):
        want = {k: next(v for v in sorted(values) if 100 * sum(w <= v for w in values) >= percent * len(values)) for k, values in by_key.items()}
        assert {r.k: r.p for r in percentile_by_key(df, "k", "v", percent, "p").collect()} == want


def test_event_time_follows_the_topic(spark):
    df = spark.createDataFrame([("a", 1000, 5), ("b", 1000, 7000)], "topic STRING, x BIGINT, y BIGINT")
    timed = assign_event_time_by_topic(df, {"a": "x", "b": F.col("y") + 1})
    assert {r.topic: r.t for r in timed.select("topic", F.unix_millis("event_time").alias("t")).collect()} == {"a": 1000, "b": 7001}
    with pytest.raises(Exception, match="no event-time rule for topic b"):
        assign_event_time_by_topic(df, {"a": "x"}).collect()


def test_a_stream_fails_on_a_topic_without_a_rule(spark, scratch):
    df = spark.createDataFrame([("a", 1000), ("c", 1000)], "topic STRING, x BIGINT")
    df.write.parquet(f"{scratch}/in")
    timed = assign_event_time_by_topic(read_feed_stream(spark, f"{scratch}/in", df.schema), {"a": "x", "b": "x"})
    query = timed.writeStream.option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).format("parquet").start(f"{scratch}/out")
    with pytest.raises(Exception, match="no event-time rule for topic c"):
        query.awaitTermination()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lateness_equals_a_loop_over_decoded_records(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    want = []
    for topic, decode in (("coupon-events", ingest.decode_coupon_frames), ("purchase-events", ingest.decode_purchase_frames)):
        times = decode(spark, data_dir).select(F.unix_millis("record_time").alias("arrived"), "timestamp").collect()
        delays = sorted(r.arrived - r.timestamp for r in times)
        p99 = delays[-(-99 * len(delays) // 100) - 1]
        want.append((topic, len(delays), p99, delays[-1], sum(d > 86_400_000 for d in delays)))
    assert sorted(tuple(r) for r in monitoring.lateness_by_topic(spark, data_dir).collect()) == want


def test_lateness_needs_a_rule_for_every_topic(spark):
    with pytest.raises(ValueError, match="song-events"):
        monitoring.lateness_by_topic(spark, "never read", ["coupon-events", "song-events"])


def test_ties_at_the_last_place_stay(spark):
    scores = [9, 9, 8, 7, 7, 7, 1]
    df = spark.createDataFrame([("d", s, i) for i, s in enumerate(scores)] + [("e", 1, 9)], "g STRING, s INT, i INT")
    got = [(r.i, r.place) for r in top_places(df, "g", "s", 4).orderBy("i").collect()]
    assert got == [(0, 1), (1, 1), (2, 3), (3, 4), (4, 4), (5, 4), (9, 1)]
    plan = top_places(df, "g", "s", 4)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_a_lost_record_is_missed_and_a_repeat_is_counted(spark):
    offsets = [0, 1, 2, 40_000, 32_768, 32_769, 100_000]
    df = spark.createDataFrame([("f", o) for o in offsets + [2, 2]] + [("g", 5)], "feed STRING, offset BIGINT")
    cover = lambda frame: {r.feed: tuple(r)[1:] for r in offset_coverage(frame, ["feed"]).collect()}
    assert cover(df) == {"f": (0, 100_000, 7, 99_994, 2), "g": (5, 5, 1, 0, 0)}
    assert cover(df.where("offset <> 32768"))["f"] == (0, 100_000, 6, 99_995, 2)


def test_differences_of_two_count_tables(spark):
    # A right, a wrong, a missing and a surplus artist.
    songs = spark.createDataFrame([("right", 3), ("wrong", 4), ("missing", 1)], "artist STRING, expected BIGINT")
    published = spark.createDataFrame([("right", 3), ("wrong", 5), ("surplus", 2)], "artist STRING, published BIGINT")
    found = differing_values(songs, published, "artist", "expected", "published").collect()
    assert {tuple(r) for r in found} == {("wrong", 4, 5), ("missing", 1, None), ("surplus", None, 2)}


def test_audit_names_exactly_the_artists_whose_counts_differ(spark):
    data_dir = os.path.join(data_root(), "odd")
    expected = {r.artist: r["count"] for r in ingest.decode_artist_song_counts(spark, data_dir).collect()}
    published = {r.artist: r["count"] for r in ingest.restore_artist_counts(spark, data_dir).collect()}
    want = {(a, expected.get(a), published.get(a)) for a in expected.keys() | published.keys() if expected.get(a) != published.get(a)}
    assert {tuple(r) for r in monitoring.artist_count_audit(spark, data_dir).collect()} == want


def test_totals_of_an_interval_join_keep_unpaired_records(spark):
    rng = random.Random(32)
    left = [(i, rng.choice(["a", "b", None]), rng.choice([None, *range(400)]), 0.5) for i in range(80)]
    right = [(i, rng.choice("ab"), rng.randrange(600)) for i in range(60)]
    got = interval_totals(
        spark.createDataFrame(left + left[:9], "li INT, lk STRING, lt BIGINT, lf FLOAT"),
        spark.createDataFrame(right + right[:9], "ri INT, rk STRING, rt BIGINT"), "lk", "rk", "lt", "rt", 20, 5,
        {"n": F.count("ri"), "last": F.max("ri")}).collect()
    want = Counter()
    for i, k, t, f in left:
        near = [ri for ri, rk, rt in right if t is not None and rk == k and t - 20 <= rt <= t + 5]
        want[i, k, t, f, len(near), max(near, default=None)] += 1
    assert Counter(tuple(r) for r in got) == want
    assert any(r.n == 0 for r in got) and any(r.n > 1 for r in got)
