"""Joins: lookup enrichment with a reject output, and the event-time interval join.

Lookup joins broadcast the lookup only after measuring it; beyond the bound
they fall back to a shuffle join, where adaptive execution splits the
partitions of hot keys.  The interval join adds a time bucket to the equi-join
key so that one hot product does not become one giant join group.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, FloatType, StringType

from eventide.sources.topics import distinct_records

# Broadcast a lookup only when its measured size stays below this many bytes.
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024


class LookupKeyConflict(ValueError):
    """The lookup maps one key to several rows, which would multiply the joined records."""


@dataclass(frozen=True)
class LookupStats:
    rows: int
    max_copies: int
    approx_bytes: int


def lookup_stats(lookup: DataFrame, key: str) -> LookupStats:
    """Row count, largest number of rows per key and approximate size of a lookup, in one job.

    Null keys never match, so they are left out.
    """
    width = F.lit(16)
    for field in lookup.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            width = width + F.coalesce(F.octet_length(F.col(field.name)), F.lit(0))
        else:
            width = width + F.lit(8)
    per_key = (
        lookup.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"), F.sum(width).alias("bytes"))
    )
    row = per_key.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"),
        F.coalesce(F.max("copies"), F.lit(0)).alias("max_copies"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
    ).first()
    return LookupStats(int(row["rows"]), int(row["max_copies"]), int(row["bytes"]))


def key_conflicts(lookup: DataFrame, key: str, name: str = "copies") -> DataFrame:
    """Keys that occur in two or more rows of a lookup, with their number of rows."""
    return (
        lookup.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) > 1)
    )


def prepare_lookup(
    lookup: DataFrame,
    key: str,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Validate a lookup (unique keys) and mark it for broadcast when it is measured small.

    Raises ``LookupKeyConflict`` when a key repeats, before anything is written.
    """
    stats = lookup_stats(lookup, key)
    if stats.max_copies > 1:
        raise LookupKeyConflict(f"lookup repeats a value of {key!r} ({stats.max_copies} rows for one key)")
    side = lookup.where(F.col(key).isNotNull())
    return F.broadcast(side) if stats.approx_bytes <= max_broadcast_bytes else side


def enrich_or_reject(records: DataFrame, lookup: DataFrame, key: str, marker: str = "known") -> DataFrame:
    """Left join records to a validated lookup (see ``prepare_lookup``) and flag the matches.

    Every record appears exactly once: with the lookup's columns and
    ``marker`` true when its key is known, otherwise with null lookup columns
    and ``marker`` false (null keys included).
    """
    side = lookup.withColumn(marker, F.lit(True))
    joined = records.join(side, on=key, how="left")
    return joined.withColumn(marker, F.coalesce(F.col(marker), F.lit(False)))


def lookup_enrich(records: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Records whose key the lookup knows, with the lookup's columns added (inner join)."""
    return records.join(lookup, on=key, how="inner")


def lookup_rejects(records: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Records whose key is null or unknown to the lookup, unchanged (anti join)."""
    return records.join(lookup, on=key, how="left_anti")


def _bucket_width(before: int, after: int, bucket: int | None) -> int:
    if before < 0 or after < 0:
        raise ValueError("window bounds must not be negative")
    width = bucket if bucket is not None else before + after
    return max(int(width), 1)


def _interval(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              left_time: str, right_time: str, before: int, after: int,
              bucket: int | None, how: str, right_driven: bool, distinct: bool = False) -> DataFrame:
    width = _bucket_width(before, after, bucket)
    lt, rt = F.col(left_time), F.col(right_time)
    if distinct:
        # Repeated deliveries go first, in a shuffle on the whole row, which is
        # spread evenly.  The join's own shuffle on (key, bucket) then stays
        # one that adaptive execution may split when a bucket of a hot key
        # grows large; a user-placed repartition there could not be split.
        left = distinct_records(left.where(F.col(left_key).isNotNull()), ())
        right = right if how == "left_anti" else right.where(F.col(right_key).isNotNull())
        right = distinct_records(right, ())
    # The left side is copied to every bucket its window touches (at most two
    # when the bucket is as wide as the window); the right side sits in one.
    spread = left.withColumn(
        "_lb",
        F.explode(F.sequence(F.floor((lt - before) / width), F.floor((lt + after) / width))),
    )
    placed = right.withColumn("_rb", F.floor(rt / width))
    cond = (
        (spread[left_key] == placed[right_key])
        & (spread["_lb"] == placed["_rb"])
        & (placed[right_time] >= spread[left_time] - F.lit(before))
        & (placed[right_time] <= spread[left_time] + F.lit(after))
    )
    if right_driven:
        return placed.join(spread, cond, how).drop("_rb")
    return spread.join(placed, cond, how).drop("_lb", "_rb")


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_time: str, right_time: str, before: int, after: int,
                  bucket: int | None = None, distinct: bool = False) -> DataFrame:
    """Every pair ``(l, r)`` with equal keys and ``l.t - before <= r.t <= l.t + after``.

    Times are integers in one unit (epoch milliseconds here), bounds inclusive.
    Null keys or times never pair.  Column names of the two sides must differ.
    The equi-join runs on ``(key, time bucket)``: a key holding a large share
    of the records is spread over its buckets, and the exact window test is
    applied to candidate pairs of one bucket only.  ``bucket`` defaults to the
    window's width, so each left record is copied to at most two buckets.
    With ``distinct=True`` identical rows (repeated deliveries, which carry
    their record id) count once.
    """
    return _interval(left, right, left_key, right_key, left_time, right_time,
                     before, after, bucket, "inner", right_driven=False, distinct=distinct)


def interval_unmatched(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                       left_time: str, right_time: str, before: int, after: int,
                       bucket: int | None = None, distinct: bool = False) -> DataFrame:
    """Right records that no left record pairs with in ``interval_join`` (anti join).

    Right records with a null key or time are returned too; filter them first
    if they should be left out.
    """
    return _interval(left, right, left_key, right_key, left_time, right_time,
                     before, after, bucket, "left_anti", right_driven=True, distinct=distinct)


def interval_totals(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                    left_time: str, right_time: str, before: int, after: int,
                    totals: Mapping[str, Column], bucket: int | None = None) -> DataFrame:
    """Each left record once, with ``totals`` over the right records that ``interval_join`` pairs it with.

    ``totals`` are aggregates that skip nulls.  Left records without a partner are
    kept, those with a null key or time among them; their right columns are null.
    One such row is added for every left record rather than looking for the
    unpaired ones: a record may sit in two time buckets and have partners in only
    one.  The rows of a record are totalled within each task before the shuffle.
    Repeated deliveries count once.
    """
    left, right = distinct_records(left, ()), distinct_records(right, ())
    pairs = interval_join(left, right, left_key, right_key, left_time, right_time, before, after, bucket)
    rows = pairs.unionByName(left, allowMissingColumns=True)
    floats = {f.name for f in left.schema.fields if isinstance(f.dataType, (FloatType, DoubleType))}
    grouped = rows.groupBy(*[c for c in left.columns if c not in floats])
    # Floats are carried along, so that their bits stay as stored.
    kept = [F.any_value(c).alias(c) for c in left.columns if c in floats]
    return grouped.agg(*kept, *[total.alias(name) for name, total in totals.items()]).select(*left.columns, *totals)


def interval_condition(left_key: Column, right_key: Column, left_time: Column, right_time: Column,
                       before_ms: int, after_ms: int) -> Column:
    """Join condition of the interval join on event-time TIMESTAMP columns, for streams.

    Written as a range on the event times so that Spark's streaming join can
    evict state once the watermark passes the range.
    """
    return (
        (left_key == right_key)
        & (right_time >= left_time - F.expr(f"INTERVAL {int(before_ms)} MILLISECONDS"))
        & (right_time <= left_time + F.expr(f"INTERVAL {int(after_ms)} MILLISECONDS"))
    )
