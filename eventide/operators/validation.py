"""Checks of records against their schemas, before any job trusts them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.transforms import is_tombstone, missing_field


def invalid_records(df: DataFrame, value_fields: Sequence[str], source: str) -> DataFrame:
    """Records of one topic dump breaking a schema whose value fields are all required.

    Returns ``feed, partition, offset, reason`` with reason ``tombstone``
    when every value field is null and ``missing_field`` when only some are.
    Null keys, blanks, case and out-of-range numbers are not schema errors.
    """
    return df.where(missing_field(value_fields)).select(
        F.lit(source).alias("feed"),
        "partition",
        "offset",
        F.when(is_tombstone(value_fields), F.lit("tombstone")).otherwise(F.lit("missing_field")).alias("reason"),
    )
