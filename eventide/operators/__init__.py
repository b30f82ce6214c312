"""Operators over keyed record DataFrames, batch or streaming."""

from eventide.operators.aggregates import (
    count_as_of,
    count_by_key,
    differing_values,
    latest_by_key,
    latest_records,
    offset_coverage,
    percentile_by_key,
    previous_value,
    running_count,
    top_places,
)
from eventide.operators.frames import decode_frames, encode_values, load_registry, schema_for
from eventide.operators.joins import (
    LookupKeyConflict,
    enrich_or_reject,
    interval_condition,
    interval_join,
    interval_totals,
    interval_unmatched,
    key_conflicts,
    lookup_enrich,
    lookup_rejects,
    lookup_stats,
    prepare_lookup,
)
from eventide.operators.transforms import (
    assign_event_time,
    assign_event_time_by_topic,
    filter_records,
    has_value,
    is_tombstone,
    map_records,
    map_values,
    missing_field,
    route,
    select_key,
    split,
)
from eventide.operators.validation import invalid_records

__all__ = [
    "LookupKeyConflict",
    "assign_event_time",
    "assign_event_time_by_topic",
    "count_as_of",
    "count_by_key",
    "decode_frames",
    "differing_values",
    "encode_values",
    "enrich_or_reject",
    "filter_records",
    "has_value",
    "interval_condition",
    "interval_join",
    "interval_totals",
    "interval_unmatched",
    "invalid_records",
    "is_tombstone",
    "key_conflicts",
    "latest_by_key",
    "latest_records",
    "load_registry",
    "lookup_enrich",
    "lookup_rejects",
    "lookup_stats",
    "map_records",
    "map_values",
    "missing_field",
    "offset_coverage",
    "percentile_by_key",
    "prepare_lookup",
    "previous_value",
    "route",
    "running_count",
    "schema_for",
    "select_key",
    "split",
    "top_places",
]
