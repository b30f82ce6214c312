"""The four jobs and their edge cases on rows built here, against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.functions import apply_discount, long_from_bytes, long_to_bytes
from eventide.functions.avro import decode_body, encode_body, frame_header, parse_record_schema
from eventide.operators import (
    LookupKeyConflict,
    count_by_key,
    interval_join,
    prepare_lookup,
    running_count,
    split,
)
from eventide.operators.aggregates import BUCKETS_US
from eventide.plans import coupons, enrichment, songs, vip
from eventide.schemas import TABLE_SCHEMAS, struct_of

T = 1772409600000
UTC = dt.timezone.utc


def ts(seconds: int) -> dt.datetime:
    return dt.datetime(2026, 3, 2, tzinfo=UTC) + dt.timedelta(seconds=seconds)


def feed(spark, name, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def test_vip_filter_equals_a_scan(spark):
    # Client records drawn at random, a third of them delivered twice.
    rng = random.Random(21)
    rows = []
    for offset in range(200):
        flag = rng.choice([True, False, None])
        rows.append((rng.choice([None, f"cl-{offset % 17}"]), rng.choice(["", " Ö ", None]), rng.choice([-1, 40, None]), flag,
                     offset % 4, offset, ts(offset)))
    got = vip.keep_vip(feed(spark, "client_feed", rows + rows[::3])).collect()
    assert Counter(tuple(r) for r in got) == Counter(r[:6] for r in rows if r[3])


def _stores(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["store_lookup"])


def test_every_sale_lands_in_one_output(spark):
    # Sales drawn at random over stores 0 to 19, of which the lookup knows the even ones.
    rng = random.Random(22)
    address = {store: (f"Road {store}", f"Town {store % 3}") for store in range(0, 20, 2)}
    sales = [(f"r{i % 50}", float(rng.randint(-5, 90)), f"thing {i}", rng.choice([None, *range(20)]), i % 3, i, ts(i)) for i in range(300)]
    routed = enrichment.route_sales(
        feed(spark, "sale_feed", sales + sales[:40]), enrichment.store_side(_stores(spark, [(k, *v) for k, v in address.items()])))
    enriched = Counter(tuple(r) for r in enrichment.enriched_rows(routed).distinct().collect())
    rejected = Counter(tuple(r) for r in enrichment.rejected_rows(routed).distinct().collect())
    assert enriched == Counter((k, a, p, *address[s], part, off) for k, a, p, s, part, off, _ in sales if s in address)
    assert rejected == Counter(r[:6] for r in sales if r[3] not in address)


def test_enrichment_rejects_duplicate_lookup_keys(spark):
    stores = _stores(spark, [(1, "x", "A"), (1, "y", "B"), (2, "z", "C")])
    with pytest.raises(LookupKeyConflict):
        enrichment.store_side(stores)


def test_enrichment_with_empty_lookup_rejects_all(spark):
    stores = enrichment.store_side(spark.createDataFrame([], TABLE_SCHEMAS["store_lookup"]))
    sales = feed(spark, "sale_feed", [("a", 1.0, "p", 1, 0, 1, ts(1)), ("b", 2.0, "q", 2, 0, 2, ts(2))])
    routed = enrichment.route_sales(sales, stores)
    assert enrichment.enriched_rows(routed).count() == 0
    assert enrichment.rejected_rows(routed).count() == 2


def test_small_lookup_is_broadcast_and_large_is_not(spark):
    stores = _stores(spark, [(1, "x", "A"), (2, "y", "B")])
    sales = feed(spark, "sale_feed", [("a", 1.0, "p", 1, 0, 1, ts(1))])
    small = enrichment.route_sales(sales, enrichment.store_side(stores))
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = enrichment.route_sales(sales, enrichment.store_side(stores, max_broadcast_bytes=0))
        assert "BroadcastHashJoin" not in large._jdf.queryExecution().executedPlan().toString()
        assert enrichment.enriched_rows(large).count() == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _coupon(key, t, product, discount, offset):
    return (key, t, product, discount, 0, offset, ts(offset))


def _purchase(key, t, product, amount, offset, description="Mug"):
    return (key, t, product, description, amount, 0, offset, ts(offset))


def test_discounts_equal_a_nested_loop(spark):
    # Coupons and purchases drawn at random over an hour and three products.
    rng = random.Random(23)
    given = [(f"c{i}", T + rng.randrange(3_600_000), rng.choice("123"), float(rng.choice([0, 25, 50, 150]))) for i in range(40)]
    bought = [(f"p{i}", T + rng.randrange(3_600_000), rng.choice("1234"), float(rng.randint(1, 64))) for i in range(120)]
    pairs = coupons.discount_pairs(
        feed(spark, "coupon_feed", [_coupon(*c, i) for i, c in enumerate(given)]),
        feed(spark, "purchase_feed", [_purchase(*p, i, f"lot {i}") for i, p in enumerate(bought)]))
    want = Counter(
        (product, at, product, f"lot {i}", amount - discount * amount / 100)
        for i, (_, at, product, amount) in enumerate(bought) for _, since, of, discount in given
        if of == product and abs(at - since) <= 300_000
    )
    assert want and Counter(tuple(r) for r in pairs.collect()) == want


def test_coupon_window_edges_both_readings(spark):
    offsets = [-300001, -300000, -60000, 0, 300000, 300001]
    c = feed(spark, "coupon_feed", [_coupon("c", T, "1", 10.0, 1)])
    p = feed(spark, "purchase_feed", [_purchase(f"p{i}", T + d, "1", 25.0, i) for i, d in enumerate(offsets)])
    both = sorted(r["timestamp"] - T for r in coupons.discount_pairs(c, p).collect())
    after = sorted(r["timestamp"] - T for r in coupons.discount_pairs(c, p, before=0).collect())
    assert both == [-300000, -60000, 0, 300000]
    assert after == [0, 300000]


def test_coupon_join_two_coupons_give_two_rows(spark):
    c = feed(spark, "coupon_feed", [_coupon("c1", T, "1", 10.0, 1), _coupon("c2", T + 1000, "1", 20.0, 2)])
    p = feed(spark, "purchase_feed", [_purchase("p", T + 2000, "1", 25.0, 1)])
    assert sorted(r["amount"] for r in coupons.discount_pairs(c, p).collect()) == [20.0, 22.5]


def test_coupon_join_matches_product_not_record_key(spark):
    c = feed(spark, "coupon_feed", [_coupon("same", T, "1", 10.0, 1), _coupon("x", T, None, 10.0, 2)])
    p = feed(spark, "purchase_feed", [_purchase("same", T, "2", 25.0, 1), _purchase("y", T, None, 25.0, 2)])
    assert coupons.discount_pairs(c, p).count() == 0


def test_interval_join_equals_brute_force(spark):
    rnd = random.Random(7)
    left = [(rnd.choice("abc"), rnd.randrange(0, 5_000), i) for i in range(300)]
    right = [(rnd.choice("abcd"), rnd.randrange(0, 5_000), i) for i in range(300)]
    left.append((None, 10, 999))
    right.append(("a", None, 999))
    ldf = spark.createDataFrame(left, "lk STRING, lt BIGINT, li INT")
    rdf = spark.createDataFrame(right, "rk STRING, rt BIGINT, ri INT")
    for before, after, bucket in [(100, 250, None), (0, 300, None), (50, 50, 7), (0, 0, None)]:
        got = sorted((r["li"], r["ri"]) for r in interval_join(ldf, rdf, "lk", "rk", "lt", "rt", before, after, bucket).collect())
        want = sorted(
            (li, ri) for lk, lt, li in left for rk, rt, ri in right
            if lk is not None and lk == rk and rt is not None and lt - before <= rt <= lt + after
        )
        assert got == want


def test_discount_is_float32_stepwise(spark):
    df = spark.createDataFrame([(269.79, 94.0), (25.0, 150.0), (None, 10.0), (10.0, None)], "amount FLOAT, discount FLOAT")
    got = [r[0] for r in df.select(apply_discount("amount", "discount")).collect()]
    assert got[0] == 16.187393188476562
    assert got[1] == -12.5
    assert got[2] is None and got[3] is None


def _songs(spark, rows):
    full = [("a", title, 100, artist, "album", "rock", part, off, ts(sec)) for title, artist, part, off, sec in rows]
    return feed(spark, "song_feed", full)


def test_song_changelog_equals_counting_in_order(spark):
    # Songs of eight artists drawn at random; some arrive in the same second, some are delivered twice.
    rng = random.Random(24)
    played = [(f"take {i}", f"band {min(rng.randrange(20), 7)}", i % 2, i, rng.randrange(60)) for i in range(250)]
    songs_df = _songs(spark, played + played[::7])
    seen: Counter = Counter()
    want = set()
    for _, artist, partition, offset, _ in sorted(played, key=lambda r: (r[4], r[2], r[3])):
        seen[artist] += 1
        want.add((partition, offset, artist, seen[artist]))
    log = songs.artist_changelog(songs_df).collect()
    assert len(log) == len(played) and {tuple(r) for r in log} == want
    assert {tuple(r) for r in songs.artist_counts(songs_df).collect()} == set(seen.items())


def test_counts_skip_null_keys_and_keep_case(spark):
    songs_df = _songs(spark, [("x", "Élan", 0, 1, 1), ("y", "élan", 0, 2, 2), ("z", None, 0, 3, 3)])
    assert sorted(tuple(r) for r in songs.artist_counts(songs_df).collect()) == [("Élan", 1), ("élan", 1)]


@pytest.mark.parametrize("widths", [(1_000_000,), (250_000, 1_000_000, 4_000_000), BUCKETS_US])
def test_running_count_equals_row_number(spark, widths):
    rnd = random.Random(3)
    rows = [(rnd.choice(["hot"] * 6 + ["a", "b", None]), rnd.randrange(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(
        [(k, dt.datetime(2026, 3, 2, tzinfo=UTC) + dt.timedelta(microseconds=t * 250_000), 0, i) for k, t, i in rows],
        "k STRING, record_time TIMESTAMP, partition INT, offset BIGINT",
    )
    got = {r["offset"]: r["count"] for r in running_count(df, "k", ["record_time", "partition", "offset"], "record_time",
                                                          widths=widths).collect()}
    want = {}
    seen: dict[str, int] = {}
    for k, t, i in sorted(rows, key=lambda r: (r[1], r[2])):
        if k is None:
            continue
        seen[k] = seen.get(k, 0) + 1
        want[i] = seen[k]
    assert got == want


def test_a_dominant_key_over_many_days_counts_on(spark):
    # One key with a record every few minutes for forty days, and a rare one.
    times = [dt.timedelta(minutes=7 * i, microseconds=i) for i in range(8000)]
    rows = [("rare" if i % 997 == 5 else "hot", dt.datetime(2026, 1, 1, tzinfo=UTC) + t, i) for i, t in enumerate(times)]
    counted = running_count(spark.createDataFrame(rows, "k STRING, at TIMESTAMP, i INT"), "k", ["at", "i"], "at")
    seen: Counter = Counter()
    want = {}
    for k, _, i in rows:
        seen[k] += 1
        want[i] = seen[k]
    assert {r.i: r["count"] for r in counted.collect()} == want


def test_split_first_match_wins_and_unmatched_dropped(spark):
    df = spark.createDataFrame([(1,), (5,), (-1,)], "x INT")
    parts = split(df, [("big", F.col("x") > 0), ("odd", F.col("x") % 2 == 1)])
    assert sorted(r.x for r in parts["big"].collect()) == [1, 5]
    assert parts["odd"].count() == 0


def test_count_by_key_drops_null_group(spark):
    df = spark.createDataFrame([("a",), (None,), ("a",)], "k STRING")
    assert [tuple(r) for r in count_by_key(df, "k").collect()] == [("a", 2)]


def test_client_frame_bytes():
    _, fields = parse_record_schema(
        '{"type":"record","name":"Client","fields":[{"name":"name","type":"string"},'
        '{"name":"age","type":"int"},{"name":"vip","type":"boolean"}]}'
    )
    framed = frame_header(258) + encode_body(["é", -65, True], fields)
    assert framed.hex() == "00" + "00000102" + "04" + "c3a9" + "8101" + "01"
    assert decode_body(framed, 5, fields) == ["é", -65, True]


def test_count_value_bytes(spark):
    df = spark.createDataFrame([(3,), (-1,), (2**63 - 1,)], "n BIGINT")
    encoded = df.select(long_to_bytes("n").alias("b"))
    assert [bytes(r.b).hex() for r in encoded.collect()] == ["0000000000000003", "ffffffffffffffff", "7fffffffffffffff"]
    assert [r.n for r in encoded.select(long_from_bytes("b").alias("n")).collect()] == [3, -1, 2**63 - 1]


def test_lookup_duplicates_raise(spark):
    with pytest.raises(LookupKeyConflict):
        prepare_lookup(spark.createDataFrame([(1, "a"), (1, "b")], "storeid INT, v STRING"), "storeid")


def test_output_schemas_are_declared():
    assert struct_of(["key", "count"]).simpleString() == "struct<key:string,count:bigint>"


def test_interval_join_drops_repeated_deliveries_in_its_shuffle(spark):
    rnd = random.Random(9)
    left = [(rnd.choice("ab"), rnd.randrange(0, 2_000), i, 1.5) for i in range(150)]
    right = [(rnd.choice("abc"), rnd.randrange(0, 2_000), i, -0.0) for i in range(150)]
    ldf = spark.createDataFrame(left + left[:40], "lk STRING, lt BIGINT, li INT, lf FLOAT")
    rdf = spark.createDataFrame(right + right[:60], "rk STRING, rt BIGINT, ri INT, rf FLOAT")
    got = sorted((r["li"], r["ri"]) for r in interval_join(ldf, rdf, "lk", "rk", "lt", "rt", 100, 50, distinct=True).collect())
    want = sorted((li, ri) for lk, lt, li, _ in left for rk, rt, ri, _ in right if lk == rk and lt - 100 <= rt <= lt + 50)
    assert got == want
    signs = {str(r["rf"]) for r in interval_join(ldf, rdf, "lk", "rk", "lt", "rt", 100, 50, distinct=True).collect()}
    assert signs <= {"-0.0"}


def test_previous_value_equals_a_sequential_scan(spark):
    from eventide.operators import previous_value

    rnd = random.Random(4)
    rows = [(rnd.choice(["hot"] * 6 + ["a", "b", None]), rnd.randrange(0, 40), i, rnd.choice([True, False, None]))
            for i in range(1500)]
    df = spark.createDataFrame(
        [(k, dt.datetime(2026, 3, 2, tzinfo=UTC) + dt.timedelta(microseconds=t * 300_000), 0, i, v)
         for k, t, i, v in rows],
        "k STRING, record_time TIMESTAMP, partition INT, offset BIGINT, v BOOLEAN",
    )
    got = {r["offset"]: r["previous"] for r in
           previous_value(df, "k", "v", ["record_time", "partition", "offset"], "record_time").collect()}
    want, last = {}, {}
    for k, t, i, v in sorted(rows, key=lambda r: (r[1], r[2])):
        if k is None:
            continue
        want[i] = last.get(k)
        if v is not None:
            last[k] = v
    assert got == want
