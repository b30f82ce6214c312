"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .histogram import KEY_BITS, find_boundaries
from .text import restore_row, row_key, saved, table, with_row, words

#: Documents of one source that one task puts in order; more only mean more tasks.
ROWS_PER_BLOCK = 10_000
#: A finish time of 1 is where a source meets its target. Later ones than 4 are never taken.
LATEST = 4


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Each source's target, from ``sizes`` with one row (source, source_size) a source.

    Sources in code-point order, null last, take ``weights`` in turn.  They
    share ``share`` times all sizes by weight; a target stops at ``repeats``
    times its source's size, and what is over is shared again by weight.

    The targets are ``min(repeats * size, level * weight)`` for one common
    level.  Sources reach their caps in the order of cap over weight, so two
    running sums over the table of sources give the level without a loop.
    """
    nth = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(nth - 1, F.lit(len(weights))) + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(repeats))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    earlier, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * float(share)
    level = (budget - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(rest)
    levelled = capped.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= F.col("cap"))
    common = F.min(F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"]
    return levelled.select(
        "source", "source_size", F.least("cap", F.coalesce(common * F.col("weight"), F.col("cap"))).alias("target")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes each.

    A document's size is its number of words.  Within a source, documents stand
    in an order shuffled by hash.  Each copy has a virtual finish time: the
    source's words up to and with it, over the source's target.  The mix is all
    copies in the order of that time, cut where the total reaches the budget, so
    every source comes within a document or so of its target.

    The cut is a time found by exact sums, which in turn gives each source one
    last place in its shuffled order for each copy.  Texts therefore don't move:
    each document is held against the places of its source.

    Null texts have size 0.  Null is a source of its own.  Rows equal in id and
    text share their place and are taken alike.  An empty table gives an empty
    result.  Input columns named like the four new ones are replaced.
    """
    size = F.size(words(F.col("text"))).cast("long")
    place = row_key(F.col("doc_id"), F.col("text"))
    slim = saved(docs.select("source", size.alias("size"), place.alias("place")), "mix-sizes")
    rows = slim.count()
    blocks = 1 << max(0, rows // ROWS_PER_BLOCK).bit_length()
    # The high bits of the place, so that blocks follow each other in the shuffled order.
    blocked = slim.withColumn("block", F.shiftright("place", 64 - blocks.bit_length() + 1) if blocks > 1 else F.lit(0))
    sums = blocked.groupBy("source", "block").agg(F.sum("size").alias("in_block"))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sums.groupBy("source").agg(F.sum("in_block").alias("source_size"))
    targets = saved(source_targets(sizes, weights, share, repeats), "mix-targets")
    sums = sums.withColumn("before", F.coalesce(F.sum("in_block").over(before), F.lit(0)))
    starts = sums.join(targets, sums["source"].eqNullSafe(targets["source"])).select(
        sums["source"].alias("of"), F.col("block").alias("in"), "before", "source_size", "target"
    )
    within = Window.partitionBy("source", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    timed = blocked.withColumn("upto", F.sum("size").over(within)).join(
        starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in"))
    )
    unit = (1 << KEY_BITS) // LATEST - 1
    copies = timed.where("target > 0").select(
        "source", "place", F.col("size").alias("weight"),
        F.explode(F.transform(
            F.sequence(F.lit(0), F.lit(repeats - 1)),
            lambda nth: F.struct(
                nth.alias("copy"),
                (F.least(F.lit(float(LATEST)), (nth * F.col("source_size") + F.col("before") + F.col("upto")) / F.col("target")) * unit)
                .cast("long").alias("key"),
            ),
        )).alias("at"),
    ).select("source", "place", "weight", "at.*")
    copies = saved(copies, "mix-finish-times")
    budget = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    cut = find_boundaries(copies, [budget], budget * 1e-6, at_most=True)[0] if budget else 0
    last = copies.where(F.col("key") < cut).groupBy("source", "copy").agg(F.max("place").alias("last"))
    lasts = last.groupBy("source").agg(F.collect_list("last").alias("lasts"))
    places = saved(
        targets.join(lasts, targets["source"].eqNullSafe(lasts["source"]), "left").select(
            F.struct(targets["source"]).alias("of"), "source_size", "target",
            F.coalesce("lasts", F.array().cast("array<bigint>")).alias("lasts"),
        ), "mix-places",
    )
    packed = with_row(docs, of=F.struct(F.col("source")), size=size, place=place)
    taken = F.size(F.filter("lasts", lambda last: F.col("place") <= last))
    return restore_row(
        packed.join(places, "of"),
        size=F.col("size"), source_size=F.col("source_size"), target=F.col("target"), copies=taken,
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, repeats counted."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def take_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` takes it."""
    names = docs.columns
    mixed = mix_sources(with_row(docs, doc_id=F.col("doc_id"), source=F.col("source"), text=F.col("text")), weights, share, repeats)
    taken = mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies")))
    return taken.select(*(F.col("row")[n].alias(n) for n in names))
