"""Dealing a corpus into shards of nearly equal bytes by a histogram sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .histogram import KEY_BITS, find_boundaries
from .text import restore_row, row_key, saved, table, with_row

#: Rows that one task numbers; more rows only mean more tasks.
ROWS_PER_BLOCK = 50_000
#: Key bits that depend on the text alone, so that equal texts sort together.
TEXT_BITS = 36


def _sort_key(doc_id: Column, text: Column) -> Column:
    by_text = F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS)
    by_row = F.shiftrightunsigned(row_key(doc_id, text), 64 - KEY_BITS + TEXT_BITS)
    return F.shiftleft(by_text, KEY_BITS - TEXT_BITS).bitwiseOR(by_row)


def shard_by_bytes(docs: DataFrame, shards: int = 24, tolerance: float = 0.01) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    A document's size is its text's UTF-8 bytes plus 8.  Documents are ordered
    by a hash of their text; exact byte counts below candidate boundaries are
    refined until each boundary is within ``tolerance`` of a shard's mean size,
    and the documents then move once.  Equal texts share a shard unless a
    boundary can't otherwise meet the tolerance: a text with very many copies is
    divided by document id.

    A null text counts as 8 bytes.  Rows without an id and repeated rows are
    dealt out like any others.  An empty table gives an empty result.  Input
    columns named like the three new ones are replaced.
    """
    text, doc_id = F.col("text"), F.col("doc_id")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8
    keyed = saved(docs.select(_sort_key(doc_id, text).alias("key"), size.alias("weight")), "shard-keys")
    total, rows = keyed.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.count("*")).first()
    mean = total / shards
    splitters = find_boundaries(keyed, [mean * i for i in range(1, shards)], tolerance * mean) if rows else []

    def placed(key: Column) -> dict[str, Column]:
        shard = sum((F.when(key >= s, 1).otherwise(0) for s in splitters), F.lit(0))
        blocks = max(1, rows // shards // ROWS_PER_BLOCK)
        return {"shard": shard.cast("int"), "block": F.pmod(F.xxhash64(key), F.lit(blocks))}

    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.select(*(c.alias(n) for n, c in placed(F.col("key")).items()))
        .groupBy("shard", "block").agg(F.count("*").alias("n"))
        .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    dealt = with_row(docs, key=_sort_key(doc_id, text), size=size)
    dealt = dealt.select("*", *(c.alias(n) for n, c in placed(F.col("key")).items()))
    dealt = dealt.withColumn("nth", F.row_number().over(Window.partitionBy("shard", "block").orderBy("key")))
    return restore_row(
        dealt.join(starts, ["shard", "block"]),
        size=F.col("size"), shard=F.col("shard"), slot=F.col("start") + F.col("nth") - 1,
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes when the corpus is dealt into 24 shards of equal bytes."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    return shard_by_bytes(docs.withColumn("text_crc32", crc)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
