"""State that streaming jobs keep as tables: keyed values, and which records have been handled.

A table is a folder of versions, one for each micro-batch that changed it.  Its
rows are dealt into parts by a hash of their key.  A version holds only the parts
that its micro-batch touched, and a list that says in which version every
other part is.  The list is written last, so a version counts once it is complete.

Version ``n`` is always computed from the newest complete version before ``n``.
A micro-batch that runs again therefore writes the same version again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from eventide.session import delete_folder, list_folders, read_text, write_text
from eventide.sources import distinct_records

#: Names the parts of a version; readers of the folder skip files that start with an underscore.
PARTS_FILE = "_PARTS"


class KeyedTable:
    """A table with one row a key, updated by micro-batches.

    ``parts`` is the number of parts of a new table; an existing one keeps its
    own.  Choose it so that a part is some hundred megabytes at most.
    """

    def __init__(self, folder: str, schema: StructType, key: Sequence[str], parts: int = 16):
        self.folder, self.schema, self.key, self.parts = folder, schema, list(key), parts
        #: Versions that this object wrote; only those are ever deleted.
        self.written: dict[int, set[int]] = {}

    def _listing(self, spark: SparkSession, before: int | None = None) -> tuple[int, dict[int, int], int] | None:
        """The newest complete version below ``before``: its number, each part's version, and the number of parts."""
        numbers = sorted((int(n.split("=")[1]) for n in list_folders(spark, self.folder) if n.startswith("version=")), reverse=True)
        for number in numbers:
            text = read_text(spark, f"{self.folder}/version={number}/{PARTS_FILE}") if before is None or number < before else None
            if text is not None:
                parts, *rows = text.split("\n")
                return number, {int(p): int(v) for p, v in (r.split() for r in rows if r)}, int(parts)
        return None

    def _rows(self, spark: SparkSession, places: dict[int, int]) -> DataFrame:
        if not places:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*(f"{self.folder}/version={v}/part={p}" for p, v in sorted(places.items())))

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The whole table as of its newest version, or the newest below ``before``."""
        listing = self._listing(spark, before)
        return self._rows(spark, listing[1] if listing else {})

    def _part(self, parts: int) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(parts)).cast("int").alias("part")

    def _touched(self, keys: DataFrame, parts: int) -> set[int]:
        return {r["part"] for r in keys.select(self._part(parts)).distinct().collect()}  # one row a part at most

    def read_near(self, keys: DataFrame, before: int) -> DataFrame:
        """The parts of the newest version below ``before`` that the ``keys`` fall into."""
        listing = self._listing(keys.sparkSession, before)
        if not listing:
            return self._rows(keys.sparkSession, {})
        touched = self._touched(keys, listing[2])
        return self._rows(keys.sparkSession, {p: v for p, v in listing[1].items() if p in touched})

    def update(self, version: int, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Write ``version``: ``merge(rows, changes)`` for the parts that the keys of ``changes`` fall into.

        ``merge`` gets all rows of these parts and returns their new rows.
        Parts that no version from the one before on points to are deleted, if this
        object wrote them.
        """
        spark = changes.sparkSession
        previous = self._listing(spark, version)
        places, parts = (dict(previous[1]), previous[2]) if previous else ({}, self.parts)
        part = self._part(parts)
        changes = changes.persist()
        touched = self._touched(changes, parts)
        if touched:
            old = self._rows(spark, {p: v for p, v in places.items() if p in touched})
            merged = merge(old, changes).select(*self.schema.fieldNames(), part).repartition("part")
            merged.write.mode("overwrite").partitionBy("part").parquet(f"{self.folder}/version={version}")
            filled = {int(n.split("=")[1]) for n in list_folders(spark, f"{self.folder}/version={version}") if n.startswith("part=")}
            places = {p: v for p, v in places.items() if p not in touched} | dict.fromkeys(filled, version)
        changes.unpersist()
        if not touched and previous is None:
            return
        rows = "".join(f"{p} {v}\n" for p, v in sorted(places.items()))
        write_text(spark, f"{self.folder}/version={version}/{PARTS_FILE}", f"{parts}\n{rows}")
        self._forget(spark, version, places, previous)
        self.written[version] = touched

    def _forget(self, spark: SparkSession, version: int, places: dict[int, int], previous: tuple | None) -> None:
        """Delete what neither this version nor the one before it needs; the latter would be the start of a retry."""
        kept = {version} | ({previous[0]} if previous else set())
        needed = set(places.items()) | (set(previous[1].items()) if previous else set())
        for old in [v for v in self.written if v not in kept]:
            unused = {p for p in self.written[old] if (p, old) not in needed}
            if unused == self.written[old]:
                delete_folder(spark, f"{self.folder}/version={old}")
                del self.written[old]
            else:
                for p in unused:
                    delete_folder(spark, f"{self.folder}/version={old}/part={p}")
                self.written[old] -= unused


RUNS = StructType([
    StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("first_offset", LongType()), StructField("last_offset", LongType()),
])
#: Offsets that are sorted and compared together, so a large partition spreads over many tasks, and a log full of gaps stays cheap.
STRETCH = 1 << 10
#: So few runs are a plain filter on the records; more are joined.
FEW_RUNS = 100


class HandledRecords:
    """Which records of one topic or several a job has handled, as unbroken runs of offsets.

    A topic read without gaps is one run a partition, however long it is, so this
    state grows with the gaps in the log and not with its records.  Records may
    arrive in any order, lag behind and come again at any later time.  Logs without
    a ``topic`` column are one topic.
    """

    def __init__(self, folder: str):
        self.table = KeyedTable(folder, RUNS, ["topic", "partition"], parts=4)

    @staticmethod
    def _ids(records: DataFrame) -> DataFrame:
        topic = F.col("topic") if "topic" in records.columns else F.lit("")
        return records.select(topic.alias("topic"), "partition", "offset")

    def runs(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """``topic, partition, first_offset, last_offset`` of every run; runs neither overlap nor touch."""
        return self.table.read(spark, before)

    def unseen(self, records: DataFrame, batch_id: int) -> DataFrame:
        """``records`` once each, without those handled before micro-batch ``batch_id``.

        ``records`` has the record id (``partition``, ``offset``, and ``topic`` if the log has several).
        """
        ids = [c for c in ("topic", "partition", "offset") if c in records.columns]
        topic = F.col("topic") if "topic" in ids else F.lit("")
        runs = self.runs(records.sparkSession, batch_id)
        few = runs.limit(FEW_RUNS + 1).collect()
        if len(few) <= FEW_RUNS:
            handled = [(topic == r["topic"]) & (F.col("partition") == r["partition"])
                       & F.col("offset").between(r["first_offset"], r["last_offset"]) for r in few]
            return distinct_records(records.where(~reduce(or_, handled, F.lit(False))), ids)
        # Only the runs that reach into a stretch of this micro-batch are compared with its records.
        runs = runs.select(F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), "first_offset", "last_offset")
        stretch = F.floor(F.col("offset") / STRETCH)
        near = self._ids(records).select("topic", "partition", stretch.alias("_stretch")).distinct().join(runs, (
            (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition"))
            & (F.col("first_offset") < (F.col("_stretch") + 1) * STRETCH) & (F.col("last_offset") >= F.col("_stretch") * STRETCH)
        )).select("_topic", "_partition", "_stretch", "first_offset", "last_offset")
        return distinct_records(records, ids).join(near, (
            (topic == F.col("_topic")) & (F.col("partition") == F.col("_partition")) & (stretch == F.col("_stretch"))
            & F.col("offset").between(F.col("first_offset"), F.col("last_offset"))
        ), "left_anti")

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Note all ``records`` as handled by micro-batch ``batch_id``."""
        ids = self._ids(records).distinct()
        stretch = F.floor(F.col("offset") / STRETCH)
        # Within a run, the offset and its rank grow in step.
        rank = F.row_number().over(Window.partitionBy("topic", "partition", stretch).orderBy("offset"))
        runs = ids.withColumn("_run", F.col("offset") - rank).groupBy("topic", "partition", stretch.alias("_stretch"), "_run").agg(
            F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
        self.table.update(batch_id, runs.select(*RUNS.fieldNames()), lambda old, new: _joined(old.unionByName(new)))


def _joined(runs: DataFrame) -> DataFrame:
    """Runs of offsets joined wherever they overlap or touch."""
    order = Window.partitionBy("topic", "partition").orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.withColumn("_starts", F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int"))
    return starts.withColumn("_run", F.sum("_starts").over(order)).groupBy("topic", "partition", "_run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).drop("_run")
