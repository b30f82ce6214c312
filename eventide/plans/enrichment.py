"""Sale enrichment: add the store's address and city to each sale, reject unknown stores.

Every sale record lands in exactly one of two outputs: the enriched topic
(known store) or the error topic (null or unknown ``storeid``, passed on
unchanged).  The store lookup must map each store id to one row; a repeated
id fails the job before anything is written.

The lookup is broadcast only when its measured size is under the bound
(see ``eventide.operators.joins.prepare_lookup``); otherwise the join
shuffles on ``storeid`` and adaptive execution splits the hot stores'
partitions.  One left join feeds both outputs in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import count_by_key, enrich_or_reject, key_conflicts, map_values, prepare_lookup, running_count
from eventide.operators.joins import DEFAULT_MAX_BROADCAST_BYTES
from eventide.schemas import struct_of
from eventide.session import run_folder
from eventide.sources import distinct_records, read_feed, read_route, read_table, write_routes

SALE_COLUMNS = ["key", "amount", "product", "storeid", "partition", "offset"]
ENRICHED_COLUMNS = ["key", "amount", "product", "storeaddress", "storecity", "partition", "offset"]
ROUTED_COLUMNS = ["key", "amount", "product", "storeid", "storeaddress", "storecity", "partition", "offset"]
ENRICHED, ERROR = "enriched", "error"


def store_side(stores: DataFrame, max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """The validated store lookup (unique ids), marked for broadcast when measured small."""
    return prepare_lookup(stores.select("storeid", "storeaddress", "storecity"), "storeid", max_broadcast_bytes)


def route_sales(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Each sale record once, with its store's columns and ``output`` = enriched or error.

    ``stores`` is the result of ``store_side``.  Works on batch and streaming
    sales (a stream-static join).
    """
    joined = enrich_or_reject(sales.select(*SALE_COLUMNS), stores, "storeid", marker="known")
    return joined.select(
        *ROUTED_COLUMNS,
        F.when(F.col("known"), F.lit(ENRICHED)).otherwise(F.lit(ERROR)).alias("output"),
    )


def enriched_rows(routed: DataFrame) -> DataFrame:
    """The enriched output: each known-store sale's value becomes a SaleAndStore; the key stays."""
    known = routed.where(F.col("output") == ENRICHED)
    value = [F.col(c) for c in ("amount", "product", "storeaddress", "storecity")]
    return map_values(known, *value, keep=["partition", "offset"])


def rejected_rows(routed: DataFrame) -> DataFrame:
    """The error output: sales of unknown stores, key and value unchanged."""
    return routed.where(F.col("output") == ERROR).select(*SALE_COLUMNS)


def run_sale_enrichment(spark: SparkSession, data_dir: str, out: str | None = None) -> str:
    """Read the sale topic with its declared schema, check the lookup, and write the
    enriched and the error topic folders (``<out>/output=enriched``, ``<out>/output=error``)
    in one pass.  Returns ``<out>``."""
    stores = store_side(read_table(spark, data_dir, "store_lookup"))
    sales = distinct_records(read_feed(spark, data_dir, "sale_feed").select(*SALE_COLUMNS))
    out = out or run_folder(spark, "sale-enrichment")
    write_routes(route_sales(sales, stores), out, "output")
    return out


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales from known stores with the store's address and city (the enriched topic)."""
    out = run_sale_enrichment(spark, data_dir)
    return read_route(spark, out, "output", ENRICHED, struct_of(ENRICHED_COLUMNS))


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose store is null or unknown, unchanged (the error topic)."""
    out = run_sale_enrichment(spark, data_dir)
    return read_route(spark, out, "output", ERROR, struct_of(SALE_COLUMNS))


def _sales_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    # Pre-aggregate before joining: at most one row per store reaches the join,
    # whatever share of the sales a hot store takes.
    sales = distinct_records(read_feed(spark, data_dir, "sale_feed").select("storeid", "partition", "offset"))
    return count_by_key(sales, "storeid")


def sales_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched sales per store city, city exactly as stored in the lookup."""
    stores = store_side(read_table(spark, data_dir, "store_lookup"))
    per_store = _sales_per_store(spark, data_dir)
    return (
        per_store.join(stores, "storeid", "inner")
        .groupBy("storecity")
        .agg(F.sum("count").cast("long").alias("count"))
    )


def rejected_sales_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected sales per unknown (non-null) store id: stores missing from the lookup."""
    stores = store_side(read_table(spark, data_dir, "store_lookup"))
    per_store = _sales_per_store(spark, data_dir)
    return per_store.join(stores, "storeid", "left_anti").select("storeid", "count")


def store_sales_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(partition, offset, storeid, count)`` update per enriched sale: the store's
    running number of sales in arrival order (``record_time``, ``partition``, ``offset``).

    The count changelog of the song topic applied to stores; the two-level
    running count keeps the hot stores from landing in one task.
    """
    stores = store_side(read_table(spark, data_dir, "store_lookup"))
    sales = read_feed(spark, data_dir, "sale_feed").where(F.col("storeid").isNotNull()).select(
        "storeid", "partition", "offset", "record_time")
    known = sales.join(stores.select("storeid"), "storeid", "left_semi")
    log = running_count(known, "storeid", ["record_time", "partition", "offset"], "record_time", distinct=True)
    return log.select("partition", "offset", "storeid", "count")


def lookup_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ids that occur in two or more lookup rows; empty means the lookup is usable."""
    return key_conflicts(read_table(spark, data_dir, "store_lookup"), "storeid", "copies")


# What the enrichment jobs return, in DuckDB SQL over the topic dumps (used by tests).
_DISTINCT_SALES = 'SELECT DISTINCT key, amount, product, storeid, "partition", "offset" FROM sale_feed'

ENRICHED_SALES_SQL = f"""
SELECT s.key, s.amount, s.product, l.storeaddress, l.storecity, s."partition", s."offset"
FROM ({_DISTINCT_SALES}) s JOIN store_lookup l ON s.storeid = l.storeid
"""

REJECTED_SALES_SQL = f"""
SELECT s.key, s.amount, s.product, s.storeid, s."partition", s."offset"
FROM ({_DISTINCT_SALES}) s
WHERE NOT EXISTS (SELECT 1 FROM store_lookup l WHERE l.storeid = s.storeid)
"""

SALES_PER_CITY_SQL = f"""
SELECT l.storecity, count(*)::BIGINT AS count
FROM ({_DISTINCT_SALES}) s JOIN store_lookup l ON s.storeid = l.storeid
GROUP BY l.storecity
"""

REJECTED_SALES_PER_STORE_SQL = f"""
SELECT s.storeid, count(*)::BIGINT AS count
FROM ({_DISTINCT_SALES}) s
WHERE s.storeid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM store_lookup l WHERE l.storeid = s.storeid)
GROUP BY s.storeid
"""

LOOKUP_KEY_CONFLICTS_SQL = """
SELECT storeid, count(*)::BIGINT AS copies
FROM store_lookup
WHERE storeid IS NOT NULL
GROUP BY storeid
HAVING count(*) > 1
"""

STORE_SALES_CHANGELOG_SQL = """
SELECT "partition", "offset", storeid,
       (row_number() OVER (PARTITION BY storeid ORDER BY record_time, "partition", "offset"))::BIGINT AS count
FROM (SELECT DISTINCT storeid, "partition", "offset", record_time FROM sale_feed s
      WHERE EXISTS (SELECT 1 FROM store_lookup l WHERE l.storeid = s.storeid))
"""
