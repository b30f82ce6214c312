"""Counting by key: the count table, its per-record changelog, and restores from it.

All counts aggregate partially before the shuffle, so a hot key costs one
partial count per task rather than one giant group.  The changelog, which
needs every record's running position, adds up a tree of time buckets (seconds
within hours within the key) so that no single task has to sort all records of
a hot key, or all its seconds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Widths of the time buckets of a running count in microseconds, each a multiple of the one before: a second, an hour.
BUCKETS_US = (1_000_000, 3_600_000_000)


def count_by_key(df: DataFrame, key: str | Column, name: str = "count", alias: str | None = None) -> DataFrame:
    """The count table: records per non-null key over all time.

    Records with a null key are not counted (Spark's ``groupBy`` would keep a
    null group, so they are removed first).
    """
    k = F.col(key) if isinstance(key, str) else key
    out = alias or (key if isinstance(key, str) else "key")
    return (
        df.select(k.alias(out))
        .where(F.col(out).isNotNull())
        .groupBy(out)
        .agg(F.count(F.lit(1)).alias(name))
    )


def _from_earlier(buckets: DataFrame, value: str, widths: Sequence[int], over: Callable[[Column], Column],
                  total: Callable[[Column, Column], Column], combine: Callable[[Column, Column], Column]) -> DataFrame:
    """``(_key, _bucket, _before)``: what each bucket takes over from the earlier ones of its key.

    ``buckets`` has one row ``(_key, _bucket, value)`` for each bucket of the
    first of ``widths``.  Within a bucket of the next width, a window looks back.
    What lies before that wider bucket comes from the same step on the wider buckets' totals.
    """
    look_back = lambda *by: Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    if len(widths) == 1:
        return buckets.select("_key", "_bucket", over(F.col(value)).over(look_back("_key")).alias("_before"))
    wide = buckets.withColumn("_wide", F.floor(F.col("_bucket") / (widths[1] // widths[0])))
    totals = wide.groupBy("_key", F.col("_wide").alias("_bucket")).agg(total(F.col(value), wide["_bucket"]).alias(value))
    upper = _from_earlier(totals, value, widths[1:], over, total, combine).select(
        "_key", F.col("_bucket").alias("_wide"), F.col("_before").alias("_upper"))
    own = wide.withColumn("_own", over(F.col(value)).over(look_back("_key", "_wide")))
    return own.join(upper, ["_key", "_wide"]).select("_key", "_bucket", combine(F.col("_own"), F.col("_upper")).alias("_before"))


def _bucketed(df: DataFrame, key: str, time: str, widths: Sequence[int]) -> DataFrame:
    if any(b % a for a, b in zip(widths, widths[1:])):
        raise ValueError("each bucket width must be a multiple of the one before")
    bucket = F.coalesce(F.floor(F.unix_micros(F.col(time)) / F.lit(widths[0])), F.lit(-1))
    return df.where(F.col(key).isNotNull()).withColumn("_bucket", bucket).repartition(key, "_bucket")


def running_count(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    time: str,
    name: str = "count",
    widths: Sequence[int] = BUCKETS_US,
    distinct: bool = False,
) -> DataFrame:
    """Append to each record the number of records of its key up to and including it.

    ``order`` is the arrival order (it must start with ``time``, a TIMESTAMP).
    Records with a null key get no row.  Per key the counts run 1..n.  With
    ``distinct=True``, identical rows (repeated deliveries) count once; they
    are removed inside the same shuffle.

    The records are shuffled once, by (key, second), and numbered within each.
    Every second's size then goes up a tree of wider buckets (``widths``), and
    comes back as the number of records before it.  The largest sort of any task
    is one key's records of one second, its seconds of one hour, or its hours;
    more widths make the last one smaller still.
    """
    keyed = _bucketed(df, key, time, widths)
    if distinct:
        keyed = keyed.distinct()
    in_bucket = Window.partitionBy(key, "_bucket")
    ranked = keyed.select(
        "*",
        F.row_number().over(in_bucket.orderBy(*[F.col(c) for c in order])).alias("_rank"),
        F.count(F.lit(1)).over(in_bucket).alias("_size"),
    )
    sizes = ranked.where(F.col("_rank") == 1).select(F.col(key).alias("_key"), "_bucket", "_size")
    zero = lambda c: F.coalesce(c, F.lit(0))
    starts = _from_earlier(sizes, "_size", widths, F.sum, lambda size, _: F.sum(size), lambda own, upper: zero(own) + zero(upper))
    starts = starts.withColumnRenamed("_bucket", "_b")
    return (
        ranked.join(starts, (F.col(key) == F.col("_key")) & (F.col("_bucket") == F.col("_b")), "inner")
        .withColumn(name, (zero(F.col("_before")) + F.col("_rank")).cast("long"))
        .drop("_bucket", "_before", "_rank", "_size", "_key", "_b")
    )


def previous_value(
    df: DataFrame,
    key: str,
    value: str,
    order: Sequence[str],
    time: str,
    name: str = "previous",
    widths: Sequence[int] = BUCKETS_US,
) -> DataFrame:
    """Append to each record the last non-null ``value`` of an earlier record of its key.

    Null when no earlier record of the key carries one.  Like ``running_count``
    this goes up a tree of time buckets, so that no task sorts all records of a
    hot key: within (key, second) a window looks back; for a second's first
    records, the last value comes from earlier seconds of the hour or earlier hours.
    """
    keyed = _bucketed(df, key, time, widths)
    within = Window.partitionBy(key, "_bucket").orderBy(*[F.col(c) for c in order]).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = keyed.withColumn("_in_bucket", F.last(F.col(value), ignorenulls=True).over(within))
    # The latest non-null value of every bucket (null when the bucket has none);
    # rows with a null value get a null ordering, which max_by skips.
    ordering = F.when(F.col(value).isNotNull(), F.struct(*[F.col(c) for c in order]))
    per_bucket = keyed.groupBy(F.col(key).alias("_key"), "_bucket").agg(F.max_by(F.col(value), ordering).alias("_last"))
    carried = _from_earlier(
        per_bucket, "_last", widths, lambda last: F.last(last, ignorenulls=True),
        lambda last, bucket: F.max_by(last, F.when(last.isNotNull(), bucket)), F.coalesce).withColumnRenamed("_bucket", "_b")
    return (
        ranked.join(carried, (F.col(key) == F.col("_key")) & (F.col("_bucket") == F.col("_b")), "inner")
        .withColumn(name, F.coalesce(F.col("_in_bucket"), F.col("_before")))
        .drop("_bucket", "_in_bucket", "_key", "_b", "_before")
    )


def top_places(df: DataFrame, group: str, score: str, places: int, name: str = "place") -> DataFrame:
    """The rows of each ``group`` with the ``places`` highest scores, and their place.

    A row's place is one more than the number of rows with a higher score, so
    equal scores share a place and ties at the last place all stay.  Spark cuts
    each task's rows down to the first places before it shuffles them.
    """
    order = Window.partitionBy(group).orderBy(F.desc(score))
    return df.withColumn(name, F.rank().over(order)).where(F.col(name) <= places).withColumn(name, F.col(name).cast("long"))


def differing_values(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str) -> DataFrame:
    """``(key, left_value, right_value)`` where two tables with one row a key disagree.

    A key that only one table has counts as a difference; the other value is null.
    """
    both = left.select(key, left_value).join(right.select(key, right_value), key, "full_outer")
    return both.where(~F.col(left_value).eqNullSafe(F.col(right_value))).select(key, left_value, right_value)


def offset_coverage(df: DataFrame, group: Sequence[str], offset: str = "offset") -> DataFrame:
    """For each group its first and last offset, its distinct ones, the missing ones between and the repeats.

    Offsets are marked in bitmaps of 32,768, which merge within each task before
    the shuffle, so the exact distinct count needs no shuffle of the records.
    """
    ranges = df.groupBy(*group, F.bitmap_bucket_number(offset).alias("_bitmap")).agg(
        F.min(offset).alias("_first"), F.max(offset).alias("_last"), F.count(F.lit(1)).alias("_rows"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(offset))).alias("_distinct"),
    )
    totals = ranges.groupBy(*group).agg(
        F.min("_first").alias("first_offset"), F.max("_last").alias("last_offset"),
        F.sum("_distinct").alias("records"), F.sum("_rows").alias("_rows"),
    )
    return totals.select(
        *group, "first_offset", "last_offset", "records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        (F.col("_rows") - F.col("records")).alias("repeats"),
    )


def latest_by_key(df: DataFrame, key: str, value: str, order: Sequence[str]) -> DataFrame:
    """The value of each key's last record in ``order`` (a table restored from its changelog)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias(value))
    )


def latest_records(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Each non-null key's last record in ``order``, with ``columns`` (a topic read as a table).

    ``max_by`` aggregates partially before the shuffle, so a hot key costs one
    candidate per task.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in order]))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(latest.alias("_latest")).select(key, "_latest.*")


def count_as_of(df: DataFrame, key: str, time: str, as_of, name: str = "count") -> DataFrame:
    """The count table as it stood at ``as_of``: records with ``time <= as_of``."""
    return count_by_key(df.where(F.col(time) <= F.lit(as_of)), key, name)


#: Bits of a whole number that are already decided after each pass of ``percentile_by_key``.
_PASSES = (42, 21, 0)


def percentile_by_key(df: DataFrame, key: str, value: str, percent: int, name: str = "percentile") -> DataFrame:
    """``(key, name)``: each key's smallest ``value`` that at least ``percent`` % of its values don't exceed.

    ``value`` holds whole numbers; null keys and values are left out.  The result is one of the
    values, never an interpolation.  Instead of sorting the values, three passes
    count them: first in wide ranges, then in narrow ones inside the range that
    the wanted rank falls into, then one by one.  So no task gets more than some
    two million counters of a key, however many records it has.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    values = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(F.col(key).alias("_key"), F.col(value).cast("long").alias("_value"))
    # The rank still to find inside the range chosen so far.
    chosen = values.groupBy("_key").agg(F.expr(f"({percent} * count(1) + 99) div 100").alias("_rank")).withColumn("_range", F.lit(0))
    known = None
    for bits in _PASSES:
        inside = values.join(chosen, "_key")
        if known is not None:
            inside = inside.where(F.shiftright("_value", known) == F.col("_range"))
        counts = inside.groupBy("_key", "_rank", F.shiftright("_value", bits).alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
        up_to = F.sum("_n").over(Window.partitionBy("_key").orderBy("_range"))
        chosen = counts.withColumn("_up_to", up_to).where((F.col("_up_to") >= F.col("_rank")) & (F.col("_up_to") - F.col("_n") < F.col("_rank")))
        chosen = chosen.select("_key", (F.col("_rank") - F.col("_up_to") + F.col("_n")).alias("_rank"), "_range")
        known = bits
    return chosen.select(F.col("_key").alias(key), F.col("_range").alias(name))
