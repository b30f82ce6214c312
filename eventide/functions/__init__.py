"""Column-level helpers and the flat-record Avro codec."""

from eventide.functions.scalar import (
    apply_discount,
    event_time_from_millis,
    long_from_bytes,
    long_to_bytes,
    true_or_false,
    utf8_bytes,
)

__all__ = [
    "apply_discount",
    "event_time_from_millis",
    "long_from_bytes",
    "long_to_bytes",
    "true_or_false",
    "utf8_bytes",
]
