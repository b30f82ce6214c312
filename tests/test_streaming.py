"""Streaming jobs: results equal the batch jobs whatever the micro-batch split,
and a restart from the checkpoint continues without loss or repetition."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide import streaming
from eventide.operators import LookupKeyConflict, load_registry
from eventide.plans import coupons, enrichment, ingest, songs, vip
from eventide.schemas import TABLE_SCHEMAS, struct_of
from eventide.session import list_folders
from eventide.sources import distinct_records, read_feed, read_feed_stream, read_table, read_topic
from tests.conftest import data_root, rows_of_spark
from tests.test_fixtures import T, _coupon, _purchase, feed

UTC = dt.timezone.utc


@pytest.fixture
def odd():
    return os.path.join(data_root(), "odd")


def _append(df, folder):
    df.write.mode("append").parquet(folder)


def _run(query):
    query.awaitTermination()
    return query


def _replay(spark, table, data_dir, folder, start, slices=3, ordered=True):
    """Feed ``table`` in ``slices`` parts and restart the job after each.

    In broker-time order, or else with records dealt out at random and every
    third one delivered again with the last part.
    """
    df = read_feed(spark, data_dir, table)
    if ordered:
        place = F.percent_rank().over(Window.orderBy("record_time"))
        cut = df.withColumn("_slice", F.least(F.floor(place * slices), F.lit(slices - 1)))
    else:
        cut = df.withColumn("_slice", F.pmod(F.xxhash64("partition", "offset"), F.lit(slices)))
        cut = cut.union(cut.where("offset % 3 = 0").withColumn("_slice", F.lit(slices - 1).cast("long")))
    for number in range(slices):
        _append(cut.where(F.col("_slice") == number).drop("_slice"), folder)
        _run(start(read_feed_stream(spark, folder, TABLE_SCHEMAS[table])))


# --- state kept as tables ---------------------------------------------------------

@pytest.mark.parametrize("few", [0, 1000])
def test_handled_records_equal_a_set_of_ids(spark, scratch, few, monkeypatch):
    monkeypatch.setattr(streaming.tables, "FEW_RUNS", few)
    rng = random.Random(41)
    handled = streaming.HandledRecords(scratch)
    seen: set = set()
    # Offsets around the edge of two stretches, in any order, with repeats and a partition that lags.
    for batch_id in range(6):
        ids = [(rng.choice("ab"), rng.randrange(2), rng.randrange(1_000, 1_080)) for _ in range(90)]
        ids += [("b", 7, o) for o in range(200_000 * batch_id, 200_000 * batch_id + 3)]
        batch = spark.createDataFrame(ids, "topic STRING, partition INT, offset BIGINT")
        for _ in range(2 if batch_id % 2 else 1):  # every other micro-batch is retried
            fresh = handled.unseen(batch, batch_id)
            assert Counter(tuple(r) for r in fresh.collect()) == Counter(set(ids) - seen)
            handled.add(batch, batch_id)
        seen |= set(ids)
    want = {(t, p, o) for t, p, o in seen if (t, p, o - 1) not in seen}
    runs = handled.runs(spark).collect()
    assert {(r.topic, r.partition, r.first_offset) for r in runs} == want and len(runs) == len(want)
    assert sum(r.last_offset - r.first_offset + 1 for r in runs) == len(seen)


def test_a_log_without_gaps_is_one_run_however_long(spark, scratch):
    handled = streaming.HandledRecords(scratch)
    for batch_id in range(3):
        handled.add(spark.range(batch_id * 300_000, (batch_id + 1) * 300_000).select(F.lit(0).alias("partition"), F.col("id").alias("offset")), batch_id)
    assert [tuple(r) for r in handled.runs(spark).collect()] == [("", 0, 0, 899_999)]


def test_a_version_rewrites_only_the_parts_it_touches(spark, scratch):
    table = streaming.count_table(scratch)
    artists = lambda names: spark.createDataFrame([(n,) for n in names], "artist STRING")
    streaming.merge_counts(artists([f"a{i}" for i in range(500)]), 0, table)
    for batch_id in range(1, 6):
        for _ in range(2):  # each micro-batch is retried
            streaming.merge_counts(artists(["a7", "new", "a7"]), batch_id, table)
    counts = {r.artist: r["count"] for r in table.read(spark).collect()}
    assert counts == {f"a{i}": 1 for i in range(500)} | {"a7": 11, "new": 5}
    assert {r.artist: r["count"] for r in table.read(spark, 5).collect()}["a7"] == 9
    folders = {v: list_folders(spark, f"{scratch}/{v}") for v in list_folders(spark, scratch)}
    # The first version still holds what never changed; versions between it and the last two are gone.
    assert set(folders) == {"version=0", "version=4", "version=5"}
    assert len(folders["version=5"]) <= 2 and 14 <= len(folders["version=0"]) <= 16
    # A table opened anew goes on from there and deletes nothing that it didn't write.
    again = streaming.count_table(scratch)
    streaming.merge_counts(artists(["a7"]), 6, again)
    assert {r.artist: r["count"] for r in again.read(spark).collect()}["a7"] == 12
    assert set(list_folders(spark, scratch)) == {*folders, "version=6"}


def test_a_tombstone_stays_deleted(spark, scratch):
    start = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rows = [("k", "first", 30, True, 0, 1, start), ("k", None, None, None, 0, 2, start + dt.timedelta(days=1)), ("j", "other", 40, False, 0, 3, start)]
    clients, table = feed(spark, "client_feed", rows), streaming.client_table(scratch)
    # The tombstone comes before the record that it deletes.
    for batch_id, offset in enumerate([2, 1, 3, 3]):
        streaming.merge_latest(clients.where(F.col("offset") == offset), batch_id, table, streaming.jobs.CLIENT_ORDER, streaming.jobs.CLIENT_VALUE)
    assert [r.key for r in table.read(spark).where("not _deleted").collect()] == ["j"]


# --- jobs against their batch versions ------------------------------------------------

def test_record_jobs_take_any_order_and_repeats(spark, scratch, odd):
    _replay(spark, "client_feed", odd, f"{scratch}/clients",
            lambda s: streaming.start_vip_clients(s, f"{scratch}/vip", f"{scratch}/ck-vip"), ordered=False)
    got = streaming.read_batches(spark, f"{scratch}/vip", vip.VIP_COLUMNS)
    assert rows_of_spark(got) == rows_of_spark(vip.keep_vip(read_feed(spark, odd, "client_feed")))

    stores = read_feed(spark, odd, "store_lookup")
    _replay(spark, "sale_feed", odd, f"{scratch}/sales",
            lambda s: streaming.start_sale_enrichment(s, stores, f"{scratch}/enrich", f"{scratch}/ck-enrich"), ordered=False)
    routed = enrichment.route_sales(distinct_records(read_feed(spark, odd, "sale_feed")), enrichment.store_side(stores))
    columns = ["output", *enrichment.ENRICHED_COLUMNS, "storeid"]
    got = streaming.read_batches(spark, f"{scratch}/enrich", columns)
    assert rows_of_spark(got) == rows_of_spark(routed.select(*columns))

    _replay(spark, "song_feed", odd, f"{scratch}/songs",
            lambda s: streaming.start_artist_counts(s, f"{scratch}/table", f"{scratch}/ck-table", updates=f"{scratch}/updates"), ordered=False)
    counts = rows_of_spark(songs.artist_counts(read_feed(spark, odd, "song_feed")))
    assert rows_of_spark(streaming.count_table(f"{scratch}/table").read(spark)) == counts
    # The last update of each artist is its count in the table.
    updates = spark.read.parquet(f"{scratch}/updates").groupBy("artist").agg(F.max_by("count", "batch_id"))
    assert rows_of_spark(updates) == counts

    _replay(spark, "client_feed", odd, f"{scratch}/clients2",
            lambda s: streaming.start_client_table(s, f"{scratch}/latest", f"{scratch}/ck-latest"), ordered=False)
    latest = streaming.client_table(f"{scratch}/latest").read(spark).where("not _deleted").select(*vip.VIP_COLUMNS)
    assert rows_of_spark(latest) == rows_of_spark(vip.client_table(spark, odd))


def test_changelogs_continue_after_restarts(spark, scratch, odd):
    _replay(spark, "song_feed", odd, f"{scratch}/songs",
            lambda s: streaming.start_artist_count_changelog(s, f"{scratch}/log", f"{scratch}/ck-log"))
    log = streaming.read_batches(spark, f"{scratch}/log", songs.CHANGELOG_COLUMNS)
    assert rows_of_spark(log) == rows_of_spark(songs.artist_changelog(read_feed(spark, odd, "song_feed")))

    _replay(spark, "client_feed", odd, f"{scratch}/clients",
            lambda s: streaming.start_vip_status_changes(s, f"{scratch}/flags", f"{scratch}/ck-flags"))
    changes = streaming.read_batches(spark, f"{scratch}/flags", streaming.jobs.VIP_CHANGE_COLUMNS)
    assert rows_of_spark(changes) == rows_of_spark(vip.vip_status_changes(spark, odd))


def test_changelog_over_several_micro_batches_in_one_run(spark, scratch, odd):
    songs_df = read_feed(spark, odd, "song_feed")
    half = songs_df.agg(F.percentile_approx("record_time", 0.5)).first()[0]
    for part in (F.col("record_time") <= half, F.col("record_time") > half):  # one file each, in arrival order
        _append(songs_df.where(part).coalesce(1), f"{scratch}/src")
    stream = read_feed_stream(spark, f"{scratch}/src", TABLE_SCHEMAS["song_feed"], files_per_trigger=1)
    query = _run(streaming.start_artist_count_changelog(stream, f"{scratch}/out", f"{scratch}/ck"))
    assert sum(1 for p in query.recentProgress if p.numInputRows > 0) == 2
    got = streaming.read_batches(spark, f"{scratch}/out", songs.CHANGELOG_COLUMNS)
    assert rows_of_spark(got) == rows_of_spark(songs.artist_changelog(songs_df))


def test_a_stream_without_rows_has_an_empty_result(spark, scratch):
    empty = spark.createDataFrame([], TABLE_SCHEMAS["client_feed"])
    _append(empty, f"{scratch}/src")
    _run(streaming.start_vip_clients(read_feed_stream(spark, f"{scratch}/src", empty.schema), f"{scratch}/out", f"{scratch}/ck"))
    assert streaming.read_batches(spark, f"{scratch}/out", vip.VIP_COLUMNS).count() == 0


def test_mirror_copies_each_record_once(spark, scratch, odd):
    _replay(spark, "raw_frames", odd, f"{scratch}/src",
            lambda s: streaming.start_topic_mirror(s, f"{scratch}/out", f"{scratch}/ck"), ordered=False)
    frames = distinct_records(read_table(spark, odd, "raw_frames"))
    copy = streaming.read_batches(spark, f"{scratch}/out", frames.columns, binary_key=True)
    assert rows_of_spark(copy) == rows_of_spark(frames)
    ids = {tuple(r) for r in frames.select("topic", "partition", "offset").collect()}
    runs = {tuple(r) for r in streaming.copied_offsets(spark, f"{scratch}/out").collect()}
    assert {r[:3] for r in runs} == {(t, p, o) for t, p, o in ids if (t, p, o - 1) not in ids}
    assert sum(last - first + 1 for _, _, first, last in runs) == len(ids)


def test_published_records_equal_the_four_batch_jobs(spark, scratch, odd):
    # A log made of the dumps' records, which pair far more often than the sample's raw ones, and of those.
    data_dir = f"{scratch}/tables"
    raw = read_table(spark, odd, "raw_frames")
    restored = ingest.restore_topics(spark, odd).withColumn("partition", F.col("partition") + 1000)
    raw.unionByName(restored).write.parquet(f"{data_dir}/raw_frames.parquet")
    for name in ("schema_registry", "store_lookup"):
        read_table(spark, odd, name).write.parquet(f"{data_dir}/{name}.parquet")
    registry, stores = load_registry(read_table(spark, data_dir, "schema_registry")), read_table(spark, data_dir, "store_lookup")
    sent = []
    _replay(spark, "raw_frames", data_dir, f"{scratch}/src", lambda s: streaming.start_publisher(
        s, registry, stores, f"{scratch}/out", f"{scratch}/ck", send=lambda rows: sent.extend(map(tuple, rows.collect()))))
    published = streaming.read_published(spark, f"{scratch}/out")
    sales = ingest.enrich_sales_topic(spark, data_dir)
    want = [
        ("vip-client-events", ingest.vip_clients_topic(spark, data_dir)), ("artist-counts", ingest.artist_counts_topic(spark, data_dir)),
        ("enriched-sale-events", sales.where("output = 'enriched'")), ("rejected-sale-events", sales.where("output = 'error'")),
        ("discounted-purchase-events", ingest.discounted_purchases_topic(spark, data_dir)),
    ]
    everything = Counter()
    for topic, rows in want:
        expected = rows_of_spark(rows.select(F.lit(topic), "key", "value"))
        assert expected and rows_of_spark(published.where(F.col("topic") == topic).select("topic", "key", "value")) == expected
        everything += expected
    assert Counter((t, k and bytes(k), v and bytes(v)) for t, k, v in sent) == everything
    bad = ingest.bad_frames(spark, data_dir).where("topic not in ('artist-counts', 'enriched-sale-events')").select("partition", "offset", "reason")
    assert rows_of_spark(published.where("topic = 'quarantine'").select("partition", "offset", "reason")) == rows_of_spark(bad)


def test_publisher_refuses_a_lookup_that_repeats_a_store(spark, scratch):
    stores = spark.createDataFrame([(1, "a", "b"), (1, "c", "d")], TABLE_SCHEMAS["store_lookup"])
    with pytest.raises(LookupKeyConflict):
        streaming.start_publisher(spark.range(0), {}, stores, f"{scratch}/out", f"{scratch}/ck")


# --- the stream-stream coupon join ------------------------------------------------------

def test_coupon_stream_pairs_across_batches_and_drops_late(spark, scratch):
    csrc, psrc = f"{scratch}/c", f"{scratch}/p"
    cs, ps = TABLE_SCHEMAS["coupon_feed"], TABLE_SCHEMAS["purchase_feed"]

    def run(delay, out, ck):
        q = streaming.start_discounted_purchases(read_feed_stream(spark, csrc, cs), read_feed_stream(spark, psrc, ps),
                                                 out, ck, delay=delay)
        return _run(q)

    def at(ms):
        return dt.datetime.fromtimestamp(ms / 1000, UTC)

    # Batch 1: a purchase whose coupon comes one micro-batch later, plus filler keeping both streams alive.
    _append(feed(spark, "purchase_feed", [_purchase("p1", T + 60000, "1", 25.0, 1)]).withColumn("record_time", F.lit(at(T + 60000))), psrc)
    _append(feed(spark, "coupon_feed", [_coupon("c0", T, "9", 10.0, 9)]).withColumn("record_time", F.lit(at(T))), csrc)
    progress = []
    for delay, name in [("1 day", "long"), ("10 minutes", "short")]:
        progress.append(run(delay, f"{scratch}/{name}", f"{scratch}/ck-{name}"))
    # Batch 2: the coupon; both streams then move to T+61 min.
    _append(feed(spark, "coupon_feed", [_coupon("c1", T, "1", 10.0, 1), _coupon("c2", T + 3660000, "8", 10.0, 2)])
            .withColumn("record_time", F.lit(at(T + 3660000))), csrc)
    _append(feed(spark, "purchase_feed", [_purchase("p2", T + 3660000, "8", 25.0, 2)])
            .withColumn("record_time", F.lit(at(T + 3660000))), psrc)
    for delay, name in [("1 day", "long"), ("10 minutes", "short")]:
        run(delay, f"{scratch}/{name}", f"{scratch}/ck-{name}")
    # Batch 3: a purchase for T+3 min arrives late, with a coupon of the same product at T.
    _append(feed(spark, "purchase_feed", [_purchase("p3", T + 180000, "1", 50.0, 3)])
            .withColumn("record_time", F.lit(at(T + 3700000))), psrc)
    reports = {}
    for delay, name in [("1 day", "long"), ("10 minutes", "short")]:
        q = run(delay, f"{scratch}/{name}", f"{scratch}/ck-{name}")
        reports[name] = [json.loads(p.json) for p in q.recentProgress]
    long_rows = sorted((r["timestamp"], r["amount"]) for r in read_topic(spark, f"{scratch}/long").collect())
    short_rows = sorted((r["timestamp"], r["amount"]) for r in read_topic(spark, f"{scratch}/short").collect())
    assert long_rows == [(T + 60000, 22.5), (T + 180000, 45.0), (T + 3660000, 22.5)]
    assert short_rows == [(T + 60000, 22.5), (T + 3660000, 22.5)]
    assert streaming.late_records(reports["short"]) == {"coupon": 0, "purchase": 1}
    assert streaming.late_records(reports["long"]) == {"coupon": 0, "purchase": 0}


def test_coupon_stream_is_sub_multiset_of_batch(spark, scratch):
    data_dir = os.path.join(data_root(), "odd")
    csrc, psrc = f"{scratch}/c", f"{scratch}/p"
    c = read_feed(spark, data_dir, "coupon_feed")
    p = read_feed(spark, data_dir, "purchase_feed")
    _append(c, csrc)
    _append(p, psrc)
    _run(streaming.start_discounted_purchases(
        read_feed_stream(spark, csrc, TABLE_SCHEMAS["coupon_feed"]),
        read_feed_stream(spark, psrc, TABLE_SCHEMAS["purchase_feed"]), f"{scratch}/out", f"{scratch}/ck"))
    got = read_topic(spark, f"{scratch}/out")
    want = coupons.discount_pairs(c, p)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_a_pair_exactly_one_day_late_is_joined(spark, scratch):
    day = 86_400_000
    folders = {t: f"{scratch}/{t}" for t in ("coupon_feed", "purchase_feed")}
    steps = [(_coupon("on-time", T + day, "9", 10.0, 1), _purchase("on-time", T + day, "9", 10.0, 1)),
             (_coupon("late", T, "71", 10.0, 2), _purchase("late", T, "71", 40.0, 2))]
    for coupon, purchase in steps:
        _append(feed(spark, "coupon_feed", [coupon]), folders["coupon_feed"])
        _append(feed(spark, "purchase_feed", [purchase]), folders["purchase_feed"])
        streams = [read_feed_stream(spark, f, TABLE_SCHEMAS[t]) for t, f in folders.items()]
        _run(streaming.start_discounted_purchases(*streams, f"{scratch}/out", f"{scratch}/ck"))
    rows = read_topic(spark, f"{scratch}/out", struct_of(coupons.PURCHASE_COLUMNS)).collect()
    assert sorted(r["productid"] for r in rows) == ["71", "9"]
