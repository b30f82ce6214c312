"""Writing topic folders.

A topic folder is a Parquet folder holding the records appended to a topic.
Batch jobs write a fresh folder per run; streaming jobs append to one with a
checkpoint (see ``eventide.streaming``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def write_topic(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as the content of a topic folder and return its path."""
    df.write.mode(mode).parquet(path)
    return path


def write_routes(df: DataFrame, path: str, route: str, mode: str = "errorifexists") -> str:
    """Write every route of ``df`` to its own folder ``path/<route>=<value>`` in one pass.

    One scan and one write feed all outputs; each route's folder can be read
    alone thanks to partition pruning.
    """
    df.write.mode(mode).partitionBy(route).parquet(path)
    return path


def read_route(spark: SparkSession, path: str, route: str, value: str, schema: StructType) -> DataFrame:
    """Read back one route written by ``write_routes`` (empty when the route got no rows).

    ``schema`` lists the columns to return; the route column itself is dropped.
    """
    full = StructType(list(schema.fields) + [StructField(route, StringType())])
    return (
        spark.read.schema(full)
        .parquet(path)
        .where(F.col(route) == value)
        .select(*[f.name for f in schema.fields])
    )


def read_topic(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a topic folder written by ``write_topic``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
