"""Sanity checks on the input tables.

:func:`table_row_counts` reports rows and distinct whole rows per table, the
first thing to look at after a load.  :func:`join_key_audit` explains rows
that drop out of the reports: for each join edge, how many child rows find
no parent, and :func:`orders_after_each_join` how many orders are left after
each join.

Plan notes: the first two run one aggregation per table.  Whole-row distinct counts
come from a single ``groupBy`` over all columns, whose partial aggregation
collapses repeats before the shuffle; long texts are shuffled as digests.  The
key audit first counts child rows per key (so a hot key such as the largest
seller becomes one row), then matches those keys against the distinct parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import TABLE_NAMES, Source, marketplace

# The join edges the reports rely on: (child table, column, parent table, column).
JOIN_EDGES: tuple[tuple[str, str, str, str], ...] = (
    ("purchases", "customer_id", "buyers", "customer_id"),
    ("order_lines", "order_id", "purchases", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_lines", "seller_id", "merchants", "seller_id"),
    ("payments", "order_id", "purchases", "order_id"),
    ("reviews", "order_id", "purchases", "order_id"),
)

# Texts longer than their SHA-256 digest in hex are compared by the digest.
DIGEST_LENGTH = 64


def _counts(name: str, df: DataFrame) -> DataFrame:
    short = [F.when(F.octet_length(c) > DIGEST_LENGTH, F.sha2(c, 256)).otherwise(F.col(c)).alias(c)
             if kind == "string" else c for c, kind in df.dtypes]
    per_row = df.select(*short).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"))


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Rows and distinct whole rows (nulls equal) of each input table."""
    m = marketplace(spark, source)
    return reduce(DataFrame.unionByName, [_counts(t, m.table(t)) for t in TABLE_NAMES])


def _edge_audit(m, child: str, ckey: str, parent: str, pkey: str) -> DataFrame:
    per_key = m.table(child).groupBy(F.col(ckey).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    parents = (m.table(parent).select(F.col(pkey).alias("k")).where(F.col("k").isNotNull())
               .distinct().withColumn("found", F.lit(True)))
    flagged = per_key.join(parents, "k", "left")
    missing = F.col("found").isNull()
    return flagged.agg(
        F.lit(f"{child}.{ckey} -> {parent}.{pkey}").alias("edge"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).cast("bigint")
        .alias("unmatched_rows"),
        F.count(F.when(missing, F.col("k"))).alias("unmatched_keys"))


def join_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Per join edge: child rows, child rows with no parent, distinct such keys."""
    m = marketplace(spark, source)
    return reduce(DataFrame.unionByName, [_edge_audit(m, *edge) for edge in JOIN_EDGES])


def orders_after_each_join(spark: SparkSession, source: Source) -> DataFrame:
    """Distinct orders still there after each join behind the order-line facts.

    One row per joined table, in the order of the joins: ``step``,
    ``table_name``, ``orders``.  Shows at which join two reports lose orders.
    """
    m = marketplace(spark, source)
    bought = m.purchases.join(m.buyers, "customer_id", "left_semi")
    lines = (m.order_lines.select("order_id", "product_id")
             .join(bought.select("order_id"), "order_id", "left_semi"))
    steps = (("purchases", m.purchases), ("buyers", bought), ("order_lines", lines),
             ("products", lines.join(m.products, "product_id", "left_semi")))
    return reduce(DataFrame.unionByName, [
        left.select("order_id").where("order_id is not null").distinct().agg(
            F.lit(step).alias("step"), F.lit(table).alias("table_name"),
            F.count(F.lit(1)).alias("orders"))
        for step, (table, left) in enumerate(steps)])


# The same results in SQL (DuckDB), with the default parameters; the tests
# check each query against its statement.
TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS row_count, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS BIGINT) AS distinct_rows"
    for t in TABLE_NAMES)

JOIN_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{ck} -> {p}.{pk}' AS edge, CAST(count(*) AS BIGINT) AS child_rows, "
    f"CAST(count(*) FILTER (WHERE x.{ck} IS NULL OR x.{ck} NOT IN "
    f"(SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)) AS BIGINT) AS unmatched_rows, "
    f"CAST(count(DISTINCT x.{ck}) FILTER (WHERE x.{ck} NOT IN "
    f"(SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)) AS BIGINT) AS unmatched_keys "
    f"FROM {c} x"
    for c, ck, p, pk in JOIN_EDGES)

ORDERS_AFTER_EACH_JOIN_SQL = """
WITH bought AS (SELECT order_id FROM purchases WHERE customer_id IN
                (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL)),
lines AS (SELECT order_id, product_id FROM order_lines WHERE order_id IN
          (SELECT order_id FROM bought WHERE order_id IS NOT NULL))
SELECT 0 AS step, 'purchases' AS table_name, count(DISTINCT order_id) AS orders FROM purchases
UNION ALL SELECT 1, 'buyers', count(DISTINCT order_id) FROM bought
UNION ALL SELECT 2, 'order_lines', count(DISTINCT order_id) FROM lines
UNION ALL SELECT 3, 'products', count(DISTINCT order_id) FROM lines
WHERE product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
"""
