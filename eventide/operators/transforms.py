"""Record-wise operators: filter, route, reshape, re-key, stamp event time.

All of them are narrow (no shuffle) and stay inside whole-stage code
generation; they work unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.scalar import event_time_from_millis


def filter_records(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep the records satisfying ``predicate``; a null predicate counts as false.

    Key and value pass unchanged.  ``where`` already drops rows whose
    predicate is null, so the predicate is used as it is, and on Parquet
    input it reaches the scan as a pushed filter.
    """
    return df.where(predicate)


def route(df: DataFrame, branches: Sequence[tuple[str, Column]], column: str = "route") -> DataFrame:
    """Tag each record with the name of the first branch whose predicate holds.

    Records matching no branch get a null route; ``split`` drops them, as a
    stream branch drops unmatched records.
    """
    tag = None
    for name, predicate in branches:
        # A null predicate is not true, so the record falls through to the next branch.
        tag = F.when(predicate, F.lit(name)) if tag is None else tag.when(predicate, F.lit(name))
    return df.withColumn(column, tag if tag is not None else F.lit(None).cast("string"))


def split(df: DataFrame, branches: Sequence[tuple[str, Column]], column: str = "route") -> dict[str, DataFrame]:
    """Split a stream by ordered predicates: first match wins, unmatched records are dropped."""
    tagged = route(df, branches, column)
    return {name: tagged.where(F.col(column) == name).drop(column) for name, _ in branches}


def map_values(df: DataFrame, *values: Column, key: str = "key", keep: Sequence[str] = ()) -> DataFrame:
    """Replace the value with ``values`` and keep the record key (and ``keep`` columns)."""
    return df.select(F.col(key), *values, *[F.col(c) for c in keep])


def map_records(df: DataFrame, key: Column, *values: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Replace key and value together, e.g. a song becomes ``(artist, 1)``."""
    return df.select(key.alias("key"), *values, *[F.col(c) for c in keep])


def select_key(df: DataFrame, key: Column) -> DataFrame:
    """Take a new record key from the value; the value itself is unchanged."""
    return df.withColumn("key", key.cast("string"))


def assign_event_time(df: DataFrame, millis: Column | str, column: str = "event_time") -> DataFrame:
    """Stamp each record with the event time carried in its payload (epoch milliseconds)."""
    return df.withColumn(column, event_time_from_millis(millis))


def assign_event_time_by_topic(df: DataFrame, rules: Mapping[str, Column | str], topic: str = "topic",
                               column: str = "event_time") -> DataFrame:
    """Stamp records of several topics with the event time that their own topic's rule takes from them.

    ``rules`` names, for each topic, the column or expression with the epoch
    milliseconds.  A record of any other topic fails the job: a guessed time
    would put it into the wrong window for good.
    """
    if not rules:
        raise ValueError("no topic has an event-time rule")
    millis = None
    for name, rule in rules.items():
        value = F.col(rule) if isinstance(rule, str) else rule
        millis = F.when(F.col(topic) == name, value) if millis is None else millis.when(F.col(topic) == name, value)
    unknown = F.raise_error(F.concat(F.lit("no event-time rule for topic "), F.coalesce(F.col(topic), F.lit("null"))))
    return assign_event_time(df, millis.otherwise(unknown.cast("long")), column)


def has_value(value_fields: Sequence[str]) -> Column:
    """True when at least one value field is set."""
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in value_fields])


def is_tombstone(value_fields: Sequence[str]) -> Column:
    """True when every value field is null (a deletion marker)."""
    return ~has_value(value_fields)


def missing_field(value_fields: Sequence[str]) -> Column:
    """True when at least one value field is null."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in value_fields])
