"""Topic dumps as DataFrames.

A dump of a topic is a Parquet table (a file or a folder of part files) with
one row per *delivered* record.  A connector may deliver a record twice; both
copies are identical, including ``partition`` and ``offset``.  A record is
therefore one distinct ``(partition, offset)`` — ``(topic, partition,
offset)`` for the mixed raw-frame dump — while a value re-sent by a producer
lands at a new offset and is a record of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from eventide.schemas import TABLE_SCHEMAS

RECORD_ID = ("partition", "offset")
FRAME_ID = ("topic", "partition", "offset")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema (no inference), or as stored if unknown."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a typed topic dump (``client_feed``, ``song_feed``, ...) with its declared schema."""
    if name not in TABLE_SCHEMAS:
        raise KeyError(f"unknown topic dump {name!r}")
    return read_table(spark, data_dir, name)


def distinct_records(df: DataFrame, keys: Sequence[str] = RECORD_ID) -> DataFrame:
    """One row per record: repeated deliveries (identical rows with equal ``keys``) collapse.

    ``df`` must carry the record id columns ``keys``.  A topic delivers copies
    of a record as identical rows, so grouping on the row's columns gives one
    row per record.  That runs as a hash aggregate (de-duplicating on the id
    alone would need a sort-based ``first()`` for every string column).
    Floating-point columns are carried with ``any_value`` rather than
    grouped on, so that their bits (``-0.0``, NaN payloads) stay exactly as
    stored.  The shuffle hashes the record id with the other columns, so it
    is spread evenly whatever the skew of the record keys.  Project and
    filter first: since copies are identical, filtering before
    de-duplicating gives the same records, and only the needed columns of
    the surviving rows are shuffled.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"record id columns {missing} are missing")
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (FloatType, DoubleType))]
    if not floats:
        return df.distinct()
    grouped = [c for c in df.columns if c not in floats]
    return df.groupBy(*grouped).agg(*[F.any_value(c).alias(c) for c in floats]).select(*df.columns)


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    pattern: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Follow a topic folder as a stream; new Parquet files are new records.

    ``pattern`` restricts the files read (for example ``song_feed.parquet``
    inside a folder of several dumps); ``files_per_trigger`` bounds the size
    of a micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(folder)
