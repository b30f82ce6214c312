"""Coupon discounts: discount every purchase of a product made near one of its coupons.

A coupon ``c`` covers a purchase ``p`` of the same product id (exact bytes)
when ``c.timestamp - before <= p.timestamp <= c.timestamp + after`` in epoch
milliseconds, both ends inclusive; by default five minutes either side.  A
purchase covered by k coupons gives k rows, each discounted from its own
amount; an uncovered purchase gives none.  Event time comes from each
payload's ``timestamp``, and both inputs are re-keyed by product id.

The batch join runs on ``(product id, time bucket)`` (see
``eventide.operators.joins.interval_join``), so a hot product is spread over
its buckets instead of forming one group of all its coupons and purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import apply_discount
from eventide.operators import has_value, interval_join, interval_totals, interval_unmatched, select_key
from eventide.schemas import PURCHASE, struct_of
from eventide.session import run_folder
from eventide.sources import read_feed, read_topic, write_topic

WINDOW_MS = 5 * 60 * 1000
PURCHASE_COLUMNS = ["key", "timestamp", "productid", "productdescription", "amount"]
UNMATCHED_COLUMNS = ["key", "timestamp", "productid", "productdescription", "amount", "partition", "offset"]


def keyed_coupons(coupons: DataFrame) -> DataFrame:
    """Coupon records re-keyed by product id; event time is the payload's epoch-ms ``timestamp``."""
    c = select_key(coupons.select("timestamp", "productid", "discount", "partition", "offset"), F.col("productid"))
    return c.select(
        F.col("key").alias("c_key"), F.col("timestamp").alias("c_time"), F.col("discount").alias("c_discount"),
        F.col("partition").alias("c_partition"), F.col("offset").alias("c_offset"),
    )


def keyed_purchases(purchases: DataFrame) -> DataFrame:
    """Purchase records re-keyed by product id; event time is the payload's epoch-ms ``timestamp``."""
    p = purchases.select("timestamp", "productid", "productdescription", "amount", "partition", "offset")
    p = select_key(p, F.col("productid"))
    return p.select(
        F.col("key").alias("p_key"),
        F.col("timestamp").alias("p_time"),
        F.col("productid").alias("p_productid"),
        F.col("productdescription").alias("p_description"),
        F.col("amount").alias("p_amount"),
        F.col("partition").alias("p_partition"),
        F.col("offset").alias("p_offset"),
    )


def discount_pairs(coupons: DataFrame, purchases: DataFrame, before: int = WINDOW_MS,
                   after: int = WINDOW_MS, bucket: int | None = None, distinct: bool = True) -> DataFrame:
    """Discounted purchases keyed by product id: one row per covering coupon.

    Repeated deliveries are removed before the join; ``distinct=False`` skips
    that for inputs already holding one row per record (decoded frames).
    """
    pairs = interval_join(keyed_coupons(coupons), keyed_purchases(purchases),
                          "c_key", "p_key", "c_time", "p_time", before, after, bucket, distinct=distinct)
    return pairs.select(
        F.col("p_productid").alias("key"),
        F.col("p_time").alias("timestamp"),
        F.col("p_productid").alias("productid"),
        F.col("p_description").alias("productdescription"),
        apply_discount("p_amount", "c_discount").alias("amount"),
    )


def _run(spark: SparkSession, data_dir: str, before: int, after: int, job: str, out: str | None) -> DataFrame:
    coupons = read_feed(spark, data_dir, "coupon_feed")
    purchases = read_feed(spark, data_dir, "purchase_feed")
    out = out or run_folder(spark, job)
    write_topic(discount_pairs(coupons, purchases, before, after), out)
    return read_topic(spark, out, struct_of(PURCHASE_COLUMNS))


def discounted_purchases(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Purchases within five minutes either side of a coupon of the same product,
    discounted, written to the output topic folder."""
    return _run(spark, data_dir, WINDOW_MS, WINDOW_MS, "discounted-purchases", out)


def discounted_purchases_after_coupon(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Purchases made at or up to five minutes after a coupon of the same product, discounted."""
    return _run(spark, data_dir, 0, WINDOW_MS, "discounted-purchases-after-coupon", out)


def purchases_without_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases (with product id and time) that no coupon covers: the join drops them."""
    coupons = keyed_coupons(read_feed(spark, data_dir, "coupon_feed"))
    purchases = (
        read_feed(spark, data_dir, "purchase_feed")
        .where(F.col("productid").isNotNull() & F.col("timestamp").isNotNull())
        .select(*UNMATCHED_COLUMNS)
    )
    return interval_unmatched(coupons, purchases, "c_key", "productid", "c_time", "timestamp",
                              WINDOW_MS, WINDOW_MS, distinct=True).select(*UNMATCHED_COLUMNS)


def coupon_redemptions_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounted purchase rows per product id; a purchase with two coupons counts twice."""
    # Only keys, times and record ids take part; descriptions and amounts are never read.
    coupons = keyed_coupons(read_feed(spark, data_dir, "coupon_feed")).drop("c_discount")
    purchases = keyed_purchases(read_feed(spark, data_dir, "purchase_feed")).select(
        "p_key", "p_time", "p_partition", "p_offset")
    pairs = interval_join(coupons, purchases, "c_key", "p_key", "c_time", "p_time", WINDOW_MS, WINDOW_MS, distinct=True)
    return pairs.groupBy(F.col("p_key").alias("productid")).agg(F.count(F.lit(1)).alias("count"))


def coupon_campaign_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each coupon achieved: the purchases it discounted, with their full and discounted value.

    Coupons that nobody used are listed with zeros.  A purchase that two
    coupons cover counts for both.
    """
    coupons = read_feed(spark, data_dir, "coupon_feed").where(F.col("productid").isNotNull() & F.col("timestamp").isNotNull())
    purchases = keyed_purchases(read_feed(spark, data_dir, "purchase_feed")).select(
        "p_key", "p_time", "p_amount", "p_partition", "p_offset")
    columns = ["partition", "offset", "key", "productid", "timestamp", "discount"]

    def value(amount: Column) -> Column:
        return F.coalesce(F.sum(amount.cast("double")), F.lit(0.0))

    return interval_totals(
        coupons.select(*columns), purchases, "productid", "p_key", "timestamp", "p_time", WINDOW_MS, WINDOW_MS, {
            "purchases": F.count("p_offset"),
            "full_amount": value(F.col("p_amount")),
            "discounted_amount": value(apply_discount("p_amount", "discount")),
        })


def purchase_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every purchase costs: the lowest price that one of its coupons gives, or its own amount without one."""
    purchases = read_feed(spark, data_dir, "purchase_feed").where(has_value(PURCHASE.fieldNames()))
    coupons = keyed_coupons(read_feed(spark, data_dir, "coupon_feed"))
    charged = interval_totals(
        purchases.select("partition", "offset", "key", "productid", "amount", "timestamp"), coupons,
        "productid", "c_key", "timestamp", "c_time", WINDOW_MS, WINDOW_MS,
        {"coupons": F.count("c_offset"), "lowest": F.min(apply_discount("amount", "c_discount"))})
    return charged.select("partition", "offset", "key", "productid", "amount", "coupons",
                          F.coalesce("lowest", "amount").alias("charged"))


# What the coupon jobs return, in DuckDB SQL over the topic dumps (used by tests).
_DISTINCT_COUPONS = 'SELECT DISTINCT "timestamp", productid, discount, "partition", "offset" FROM coupon_feed'
_DISTINCT_PURCHASES = (
    'SELECT DISTINCT key, "timestamp", productid, productdescription, amount, "partition", "offset" FROM purchase_feed'
)
_DISCOUNTED = """
SELECT p.productid AS key, p."timestamp", p.productid, p.productdescription,
       CAST(p.amount - CAST(CAST(c.discount * p.amount AS FLOAT) / CAST(100 AS FLOAT) AS FLOAT) AS FLOAT) AS amount
FROM ({coupons}) c JOIN ({purchases}) p
  ON c.productid = p.productid
 AND p."timestamp" BETWEEN c."timestamp" - {before} AND c."timestamp" + 300000
"""

DISCOUNTED_PURCHASES_SQL = _DISCOUNTED.format(coupons=_DISTINCT_COUPONS, purchases=_DISTINCT_PURCHASES, before=300000)

DISCOUNTED_PURCHASES_AFTER_COUPON_SQL = _DISCOUNTED.format(
    coupons=_DISTINCT_COUPONS, purchases=_DISTINCT_PURCHASES, before=0)

PURCHASES_WITHOUT_COUPON_SQL = f"""
SELECT p.key, p."timestamp", p.productid, p.productdescription, p.amount, p."partition", p."offset"
FROM ({_DISTINCT_PURCHASES}) p
WHERE p.productid IS NOT NULL AND p."timestamp" IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM coupon_feed c
    WHERE c.productid = p.productid
      AND p."timestamp" BETWEEN c."timestamp" - 300000 AND c."timestamp" + 300000)
"""

COUPON_REDEMPTIONS_PER_PRODUCT_SQL = f"""
SELECT productid, count(*)::BIGINT AS count FROM ({DISCOUNTED_PURCHASES_SQL}) GROUP BY productid
"""

_DISCOUNT = "CAST(p.amount - CAST(CAST(c.discount * p.amount AS FLOAT) / CAST(100 AS FLOAT) AS FLOAT) AS FLOAT)"

COUPON_CAMPAIGN_RESULTS_SQL = f"""
SELECT c."partition", c."offset", c.key, c.productid, c."timestamp", c.discount, count(p."offset")::BIGINT AS purchases,
       coalesce(sum(p.amount::DOUBLE), 0) AS full_amount, coalesce(sum({_DISCOUNT}::DOUBLE), 0) AS discounted_amount
FROM (SELECT DISTINCT "partition", "offset", key, productid, "timestamp", discount FROM coupon_feed) c
LEFT JOIN ({_DISTINCT_PURCHASES}) p
  ON c.productid = p.productid AND p."timestamp" BETWEEN c."timestamp" - 300000 AND c."timestamp" + 300000
WHERE c.productid IS NOT NULL AND c."timestamp" IS NOT NULL
GROUP BY ALL
"""

PURCHASE_CHARGES_SQL = f"""
SELECT p."partition", p."offset", p.key, p.productid, p.amount, count(c."offset")::BIGINT AS coupons,
       coalesce(min({_DISCOUNT}), p.amount) AS charged
FROM ({_DISTINCT_PURCHASES}) p
LEFT JOIN ({_DISTINCT_COUPONS}) c
  ON c.productid = p.productid AND p."timestamp" BETWEEN c."timestamp" - 300000 AND c."timestamp" + 300000
WHERE coalesce(p."timestamp"::VARCHAR, p.productid, p.productdescription, p.amount::VARCHAR) IS NOT NULL
GROUP BY p."partition", p."offset", p.key, p.productid, p.amount
"""
