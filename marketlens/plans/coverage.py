"""Seller coverage: which categories the sellers of a city sell, and the gaps.

Two views of "sellers of a city per category" exist on purpose:

* :func:`city_sellers_per_category` reads lines, sellers and products only,
  so lines of unknown orders still count;
* :func:`city_category_coverage` goes through the enriched order lines
  (:func:`marketlens.plans.demand.order_line_facts`), so a line needs a known
  order and buyer.

They agree whenever every line's order and buyer exist;
:func:`coverage_cross_check` flags where they do not.  Cities are compared
exactly as stored.

Plan notes: order lines are joined to their seller first (for one city, to
that city's few merchants, so only its lines go further) and then reduced to
distinct (seller, product) or (order, seller, product) keys, which partial
aggregation does before the shuffle.  The seller join is a plain
scan-to-scan join: a broadcast when the merchants are small, otherwise a
shuffled join in which adaptive execution splits a seller holding a large
share of all lines (de-duplicating first would put such a seller's rows in
one task of the join).  Membership tests against orders and buyers are semi
joins, so they never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import keyed_anti_join
from marketlens.plans.demand import DEFAULT_CITY, sold_categories
from marketlens.plans.geography import SKETCH_LG_K
from marketlens.sources.tables import Marketplace, Source, marketplace


def _city_merchants(m: Marketplace, city: str | None) -> DataFrame:
    merchants = m.merchants.select("seller_id", "seller_city")
    if city is None:
        return merchants
    return merchants.where(F.col("seller_city") == F.lit(city))


def _seller_products(m: Marketplace, city: str | None) -> DataFrame:
    """Distinct (seller_id, seller_city, product_category_name) from lines, sellers, products."""
    pairs = (m.order_lines.select("seller_id", "product_id")
             .join(_city_merchants(m, city), "seller_id", "inner").distinct())
    return (pairs.join(m.products.select("product_id", "product_category_name"),
                       "product_id", "inner")
            .select("seller_id", "seller_city", "product_category_name"))


def city_sellers_per_category(spark: SparkSession, source: Source,
                              city: str = DEFAULT_CITY) -> DataFrame:
    """Distinct sellers based in ``city`` per category, from lines, sellers and products."""
    m = marketplace(spark, source)
    return (_seller_products(m, city)
            .groupBy("product_category_name", "seller_city")
            .agg(F.count_distinct("seller_id").alias("sellers_number")))


def all_city_sellers_per_category(spark: SparkSession, source: Source) -> DataFrame:
    """Exact distinct sellers per (seller city, category), every city at once."""
    m = marketplace(spark, source)
    return (_seller_products(m, None)
            .groupBy("seller_city", "product_category_name")
            .agg(F.count_distinct("seller_id").alias("sellers_number")))


def approx_sellers_per_category_city(spark: SparkSession, source: Source,
                                     lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct sellers per (seller city, category), by DataSketches HLL.

    Reads the lines as they are (no exact de-duplication step), so the only
    shuffle after the joins carries one compact sketch per group and task.
    """
    m = marketplace(spark, source)
    lines = (m.order_lines.select("seller_id", "product_id")
             .join(m.merchants.select("seller_id", "seller_city"), "seller_id", "inner")
             .join(m.products.select("product_id", "product_category_name"), "product_id", "inner"))
    return (lines.groupBy("seller_city", "product_category_name")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("seller_id", lg_k))
                 .alias("sellers_estimate")))


def _assortment(m: Marketplace, city: str | None) -> DataFrame:
    """Distinct (seller_id, seller_city, category) over enriched order lines."""
    known_orders = (m.purchases.select("order_id", "customer_id")
                    .join(m.buyers.select("customer_id"), "customer_id", "left_semi")
                    .select("order_id"))
    merchants = _city_merchants(m, city)
    if city is None:
        merchants = merchants.where(F.col("seller_city").isNotNull())
    lines = (m.order_lines.select("order_id", "seller_id", "product_id")
             .join(merchants, "seller_id", "inner").distinct()
             .join(known_orders, "order_id", "left_semi"))
    return (lines.join(m.products.select("product_id", "product_category_name"),
                       "product_id", "inner")
            .select("seller_id", "seller_city", "product_category_name")
            .distinct())


def city_seller_assortment(spark: SparkSession, source: Source,
                           city: str = DEFAULT_CITY) -> DataFrame:
    """Distinct (seller, category) pairs sold by sellers based in ``city``."""
    return _assortment(marketplace(spark, source), city)


def city_category_coverage(spark: SparkSession, source: Source,
                           city: str = DEFAULT_CITY) -> DataFrame:
    """Sellers of ``city`` per category through enriched order lines."""
    return (city_seller_assortment(spark, source, city)
            .groupBy("product_category_name", "seller_city")
            .agg(F.count(F.lit(1)).alias("sellers_count")))


def city_coverage_total(spark: SparkSession, source: Source,
                        city: str = DEFAULT_CITY) -> DataFrame:
    """Total seller-category pairs of ``city``; no row when its sellers sold nothing."""
    return (city_seller_assortment(spark, source, city).groupBy("seller_city")
            .agg(F.count(F.lit(1)).alias("seller_category_pairs")))


def all_city_coverage_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Seller-category pair totals of every non-null seller city that sold something."""
    return (_assortment(marketplace(spark, source), None).groupBy("seller_city")
            .agg(F.count(F.lit(1)).alias("seller_category_pairs")))


def city_coverage_total_from_lines(spark: SparkSession, source: Source,
                                   city: str = DEFAULT_CITY) -> DataFrame:
    """Total seller-category pairs of ``city`` from lines, sellers and products only."""
    return (city_sellers_per_category(spark, source, city).groupBy("seller_city")
            .agg(F.sum("sellers_number").cast("bigint").alias("seller_category_pairs")))


def city_category_gaps(spark: SparkSession, source: Source,
                       city: str = DEFAULT_CITY) -> DataFrame:
    """Non-null sold categories that no seller based in ``city`` sold."""
    covered = city_category_coverage(spark, source, city)
    return keyed_anti_join(sold_categories(spark, source), covered, "product_category_name")


def all_city_category_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """For every non-null seller city, the non-null sold categories none of its sellers sold.

    The answer is a complement: every sold category not in the city's own
    set.  The set of sold categories (one entry per category of the product
    taxonomy) is computed once as a scalar subquery, and each city's covered
    set is removed from it with ``array_except``, so each city costs one pass
    over the category list and no pairs are generated beyond the output.
    """
    m = marketplace(spark, source)
    sold = (sold_categories(spark, m).where(F.col("product_category_name").isNotNull())
            .agg(F.sort_array(F.collect_set("product_category_name"))).scalar())
    covered = (_assortment(m, None).groupBy("seller_city")
               .agg(F.collect_set("product_category_name").alias("covered")))
    cities = m.merchants.select("seller_city").where(F.col("seller_city").isNotNull()).distinct()
    gaps = cities.join(covered, "seller_city", "left").select(
        "seller_city",
        F.explode(F.array_except(F.coalesce(sold, F.array().cast("array<string>")),
                                 F.coalesce(F.col("covered"), F.array().cast("array<string>"))))
        .alias("product_category_name"))
    return gaps


def coverage_cross_check(spark: SparkSession, source: Source,
                         city: str = DEFAULT_CITY) -> DataFrame:
    """Both per-category seller counts of ``city`` side by side, flagging differences."""
    a = city_sellers_per_category(spark, source, city).select(
        F.col("product_category_name").alias("a_cat"), "sellers_number")
    b = city_category_coverage(spark, source, city).select(
        F.col("product_category_name").alias("b_cat"), "sellers_count")
    joined = a.join(b, a["a_cat"].eqNullSafe(b["b_cat"]), "full_outer")
    number = F.coalesce(F.col("sellers_number"), F.lit(0).cast("bigint"))
    count = F.coalesce(F.col("sellers_count"), F.lit(0).cast("bigint"))
    return joined.select(
        F.when(F.col("a_cat").isNotNull() | F.col("sellers_number").isNotNull(), F.col("a_cat"))
        .otherwise(F.col("b_cat")).alias("product_category_name"),
        number.alias("sellers_number"),
        count.alias("sellers_count"),
        (number != count).alias("differs"))


# The same results in SQL (DuckDB), with the default parameters; the tests
# check each query against its statement.
_FACTS = """
  SELECT l.product_id, l.order_id, p.customer_id, b.customer_city, l.order_item_id,
         l.seller_id, pr.product_category_name
  FROM purchases p JOIN buyers b ON p.customer_id = b.customer_id
  JOIN order_lines l ON l.order_id = p.order_id
  JOIN products pr ON pr.product_id = l.product_id
"""

CITY_SELLERS_PER_CATEGORY_SQL = f"""
SELECT pr.product_category_name, s.seller_city,
       CAST(count(DISTINCT l.seller_id) AS BIGINT) AS sellers_number
FROM order_lines l JOIN merchants s ON l.seller_id = s.seller_id
JOIN products pr ON l.product_id = pr.product_id
WHERE s.seller_city = '{DEFAULT_CITY}'
GROUP BY pr.product_category_name, s.seller_city
"""

ALL_CITY_SELLERS_PER_CATEGORY_SQL = """
SELECT s.seller_city, pr.product_category_name,
       CAST(count(DISTINCT l.seller_id) AS BIGINT) AS sellers_number
FROM order_lines l JOIN merchants s ON l.seller_id = s.seller_id
JOIN products pr ON l.product_id = pr.product_id
GROUP BY s.seller_city, pr.product_category_name
"""

CITY_SELLER_ASSORTMENT_SQL = f"""
SELECT DISTINCT s.seller_id, s.seller_city, f.product_category_name
FROM merchants s JOIN ({_FACTS}) f ON s.seller_id = f.seller_id
WHERE s.seller_city = '{DEFAULT_CITY}'
"""

CITY_CATEGORY_COVERAGE_SQL = f"""
SELECT product_category_name, seller_city, CAST(count(*) AS BIGINT) AS sellers_count
FROM ({CITY_SELLER_ASSORTMENT_SQL}) a GROUP BY product_category_name, seller_city
"""

CITY_COVERAGE_TOTAL_SQL = f"""
SELECT seller_city, CAST(sum(sellers_count) AS BIGINT) AS seller_category_pairs
FROM ({CITY_CATEGORY_COVERAGE_SQL}) c GROUP BY seller_city
"""

CITY_COVERAGE_TOTAL_FROM_LINES_SQL = f"""
SELECT seller_city, CAST(sum(sellers_number) AS BIGINT) AS seller_category_pairs
FROM ({CITY_SELLERS_PER_CATEGORY_SQL}) c GROUP BY seller_city
"""

CITY_CATEGORY_GAPS_SQL = f"""
SELECT DISTINCT f.product_category_name FROM ({_FACTS}) f
WHERE f.product_category_name IS NOT NULL
  AND f.product_category_name NOT IN (
    SELECT product_category_name FROM ({CITY_CATEGORY_COVERAGE_SQL}) c
    WHERE product_category_name IS NOT NULL)
"""

ALL_CITY_COVERAGE_TOTALS_SQL = f"""
SELECT s.seller_city, CAST(count(*) AS BIGINT) AS seller_category_pairs FROM (
  SELECT DISTINCT s.seller_id, s.seller_city, f.product_category_name
  FROM merchants s JOIN ({_FACTS}) f ON s.seller_id = f.seller_id
  WHERE s.seller_city IS NOT NULL) s
GROUP BY s.seller_city
"""

ALL_CITY_CATEGORY_GAPS_SQL = f"""
WITH cities AS (SELECT DISTINCT seller_city FROM merchants WHERE seller_city IS NOT NULL),
     sold AS (SELECT DISTINCT product_category_name FROM ({_FACTS}) f
              WHERE product_category_name IS NOT NULL),
     covered AS (SELECT DISTINCT s.seller_city, f.product_category_name
                 FROM merchants s JOIN ({_FACTS}) f ON s.seller_id = f.seller_id)
SELECT c.seller_city, d.product_category_name FROM cities c CROSS JOIN sold d
WHERE NOT EXISTS (SELECT 1 FROM covered v WHERE v.seller_city = c.seller_city
                  AND v.product_category_name = d.product_category_name)
"""

COVERAGE_CROSS_CHECK_SQL = f"""
SELECT CASE WHEN a.product_category_name IS NOT NULL OR a.sellers_number IS NOT NULL
            THEN a.product_category_name ELSE b.product_category_name END AS product_category_name,
       coalesce(a.sellers_number, 0) AS sellers_number,
       coalesce(b.sellers_count, 0) AS sellers_count,
       coalesce(a.sellers_number, 0) <> coalesce(b.sellers_count, 0) AS differs
FROM ({CITY_SELLERS_PER_CATEGORY_SQL}) a
FULL OUTER JOIN ({CITY_CATEGORY_COVERAGE_SQL}) b
  ON a.product_category_name IS NOT DISTINCT FROM b.product_category_name
"""
