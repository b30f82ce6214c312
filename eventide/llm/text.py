"""Shared column expressions and small table helpers of the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_folder

# A word is a run of anything but the ASCII blanks: space and \t \n \v \f \r.
WORD = r"[^\x20\x09-\x0D]+"
BLANK = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key(doc_id: Column, text: Column) -> Column:
    """A 64-bit key of a document row that tells null ids and null texts apart.

    Rows with equal id and text share it; they are interchangeable.
    """
    return F.xxhash64(doc_id, doc_id.isNull(), text, text.isNull())


def with_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """``columns`` beside a struct ``row`` of all input columns.

    Packing keeps the input's own column names out of the way of an operator's.
    """
    return docs.select(F.struct("*").alias("row"), *(c.alias(n) for n, c in columns.items()))


def restore_row(packed: DataFrame, **columns: Column) -> DataFrame:
    """The columns of ``row`` followed by ``columns``, which replace columns of the same name."""
    new = {n.lower() for n in columns}
    old = [f.name for f in packed.schema["row"].dataType.fields if f.name.lower() not in new]
    return packed.select(*(F.col("row")[n].alias(n) for n in old), *(c.alias(n) for n, c in columns.items()))


def saved(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once as Parquet to the shared checkpoint folder and read back.

    A lost executor then costs no more than its own tasks, later steps don't
    repeat the work, and Spark knows the table's true size when it plans joins.
    """
    folder = run_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


#: A table is copied to every executor up to this size, and joined by a shuffle beyond it.
#: While Spark's driver builds and sends a copy, it holds the table several times.
BROADCAST_BYTES = 32 << 20
#: What a 64-bit key takes in such a copy, its place in the hash table included.
KEY_BYTES = 80


def copied_if_small(frame: DataFrame, row_bytes: int) -> DataFrame:
    """A saved table, marked for broadcast if its counted rows of ``row_bytes`` each stay below ``BROADCAST_BYTES``."""
    return F.broadcast(frame) if frame.count() * row_bytes <= BROADCAST_BYTES else frame


class Scratch:
    """Tables that one run of an operator writes to the shared checkpoint folder, and deletes once they are used up."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder = spark, run_folder(spark, name)
        self.written: set[str] = set()

    def saved(self, frame: DataFrame, name: str) -> DataFrame:
        """Like the function ``saved``, under a name that no other table of this run has."""
        if name in self.written:
            raise ValueError(f"this run already has a table {name!r}")
        self.written.add(name)
        frame.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(frame.schema).parquet(f"{self.folder}/{name}")

    def discard(self, *names: str) -> None:
        """Delete tables of this run that nothing reads any more."""
        for name in names:
            self.written.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def discard_all_but(self, *names: str) -> None:
        self.discard(*(self.written - set(names)))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder that holds the corpus tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
