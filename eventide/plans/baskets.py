"""What customers buy together: pairs of products on the same receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.sources import read_feed

#: Products of one receipt that are paired in one go.
BLOCK = 1_000


def count_pairs(df: DataFrame, group: str, item: str, block: int = BLOCK) -> DataFrame:
    """``(item_a, item_b, groups, groups_a, groups_b)`` for every two items that share a group, ``item_a < item_b``.

    ``groups`` is the number of groups that hold both, the others the number that hold
    each.  Rows with a null group or item are left out, and repeats inside a
    group count once.

    Repeats go first, in a shuffle by group and item.  A group of more than ``block`` items is cut into
    blocks, and every two blocks meet under a key of their own.  So no task pairs
    a whole large group, and each pair still meets exactly once.
    """
    held = df.where(F.col(group).isNotNull() & F.col(item).isNotNull()).select(
        F.col(group).alias("_group"), F.col(item).alias("_item")).distinct()
    sized = held.withColumn("_blocks", F.ceil(F.count(F.lit(1)).over(Window.partitionBy("_group")) / block))
    blocks = sized.withColumn("_block", F.pmod(F.xxhash64("_item"), F.col("_blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    met = blocks.withColumn("_other", other).select(
        "_group", "_item", "_block", F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high"))
    a, b = met.alias("a"), met.alias("b")
    pairs = a.join(b, (
        (F.col("a._group") == F.col("b._group")) & (F.col("a._low") == F.col("b._low")) & (F.col("a._high") == F.col("b._high"))
        & (F.col("a._item") < F.col("b._item"))
        # Items of the same block meet under every key of that block; only one of them counts.
        & (F.least("a._block", "b._block") == F.col("a._low")) & (F.greatest("a._block", "b._block") == F.col("a._high"))))
    counted = pairs.groupBy(F.col("a._item").alias("item_a"), F.col("b._item").alias("item_b")).agg(F.count(F.lit(1)).alias("groups"))
    totals = held.groupBy("_item").agg(F.count(F.lit(1)).alias("_groups"))
    for side in ("a", "b"):
        counted = counted.join(totals.select(F.col("_item").alias(f"item_{side}"), F.col("_groups").alias(f"groups_{side}")), f"item_{side}")
    return counted.select("item_a", "item_b", "groups", "groups_a", "groups_b")


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two products that share a receipt, with the receipts that hold both and each of them.

    A receipt is all sales with the same key.  Compare ``receipts`` with the
    other two counts to choose what to offer or discount together.
    """
    pairs = count_pairs(read_feed(spark, data_dir, "sale_feed"), "key", "product")
    return pairs.toDF("product_a", "product_b", "receipts", "receipts_a", "receipts_b")


# What products_bought_together returns, in DuckDB SQL over the topic dump (used by tests).
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT key, product FROM sale_feed WHERE key IS NOT NULL AND product IS NOT NULL),
     totals AS (SELECT product, count(*) AS receipts FROM held GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS receipts,
       any_value(ta.receipts) AS receipts_a, any_value(tb.receipts) AS receipts_b
FROM held a JOIN held b ON a.key = b.key AND a.product < b.product
JOIN totals ta ON ta.product = a.product JOIN totals tb ON tb.product = b.product
GROUP BY a.product, b.product
"""
