"""Scalar column expressions; all of them run inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def apply_discount(amount: Column | str, discount: Column | str) -> Column:
    """``amount - discount * amount / 100`` with every step rounded to 32-bit float.

    Prices and percentages are 32-bit floats.  Spark multiplies two floats in
    float, but ``/`` divides in double, so the quotient is cast back to float
    before the subtraction; a double quotient rounded only at the end would
    differ in the last bit for about a third of inputs.  There is no rounding
    to cents and no clamping: a discount above 100 gives a negative amount.
    """
    a = _col(amount).cast("float")
    d = _col(discount).cast("float")
    return (a - ((d * a) / F.lit(100)).cast("float")).cast("float")


def event_time_from_millis(millis: Column | str) -> Column:
    """Event time as a TIMESTAMP from epoch milliseconds carried in a payload."""
    return F.timestamp_millis(_col(millis))


def true_or_false(predicate: Column) -> Column:
    """A predicate where null counts as false, as for records missing the field."""
    return F.coalesce(predicate, F.lit(False))


def utf8_bytes(text: Column | str) -> Column:
    """UTF-8 bytes of a string (null stays null)."""
    return F.encode(_col(text), "UTF-8")


def long_to_bytes(n: Column | str) -> Column:
    """A signed 64-bit integer as 8 big-endian bytes (two's complement)."""
    return F.unhex(F.lpad(F.hex(_col(n).cast("long")), 16, "0"))


def long_from_bytes(b: Column | str) -> Column:
    """8 big-endian bytes read as a signed 64-bit integer; null unless exactly 8 bytes."""
    b = _col(b)
    return F.when(F.octet_length(b) == 8, F.conv(F.hex(b), 16, -10).cast("long"))
