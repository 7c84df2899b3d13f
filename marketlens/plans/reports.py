"""The written marketplace reports.

Each report computes its main result once, cuts its lineage with a reliable
``checkpoint()`` in the shared checkpoint folder, derives its side reports
from that result (so the joins behind it run once) and writes every report
as one headered CSV file in its own new folder under ``out_dir``.  Writing
refuses to replace an existing folder.

``out_dir`` defaults to a new folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import keyed_anti_join, top_k
from marketlens.plans import coverage, demand, geography, payments, reviews
from marketlens.session import fresh_folder
from marketlens.sources.csv import read_csv_table, write_csv_report
from marketlens.sources.tables import Source, marketplace

REVIEW_REPORT_ROWS = 30


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir or fresh_folder(spark, name)).rstrip("/")


def city_presence_report(spark: SparkSession, source: Source, out_dir: str | None = None,
                         k: int = geography.DEFAULT_K) -> DataFrame:
    """Top buyer cities by orders and top seller cities by sellers, each written out.

    Returns ``(report, city, city_count)`` with report ``customer_cities`` or
    ``seller_cities``.
    """
    out = _out(spark, out_dir, "city_presence_report")
    m = marketplace(spark, source)
    customers = geography.top_customer_cities(spark, m, k).checkpoint()
    sellers = geography.top_seller_cities(spark, m, k).checkpoint()
    write_csv_report(customers, f"{out}/customer_cities",
                     [F.col("customer_city_count").desc(), F.col("customer_city").asc()])
    write_csv_report(sellers, f"{out}/seller_cities",
                     [F.col("seller_city_count").desc(), F.col("seller_city").asc_nulls_last()])
    return customers.select(F.lit("customer_cities").alias("report"),
                            F.col("customer_city").alias("city"),
                            F.col("customer_city_count").alias("city_count")).unionByName(
        sellers.select(F.lit("seller_cities").alias("report"),
                       F.col("seller_city").alias("city"),
                       F.col("seller_city_count").alias("city_count")))


def category_demand_report(spark: SparkSession, source: Source, out_dir: str | None = None,
                           category: str = demand.DEFAULT_CATEGORY,
                           city: str = demand.DEFAULT_CITY,
                           k: int = demand.DEFAULT_K) -> DataFrame:
    """City-by-category demand; writes the sold-category count, the top cities for
    ``category`` and the demand of ``city``.  Returns all demand rows."""
    out = _out(spark, out_dir, "category_demand_report")
    rows = demand.city_category_demand(spark, source).checkpoint()
    # Every enriched line falls in one demand group, so the groups' categories
    # are exactly the sold categories.
    sold = rows.select("product_category_name").distinct().agg(
        F.count(F.lit(1)).alias("categories"))
    write_csv_report(sold, f"{out}/sold_category_count")
    by_lines = [F.col("line_count").desc(), F.col("customer_city").asc_nulls_last()]
    top = top_k(rows.where(F.col("product_category_name") == F.lit(category)), k, by_lines)
    write_csv_report(top, f"{out}/top_cities_for_category", by_lines)
    write_csv_report(rows.where(F.col("customer_city") == F.lit(city)),
                     f"{out}/category_demand_in_city",
                     [F.col("line_count").desc(), F.col("product_category_name").asc_nulls_last()])
    return rows


def city_seller_coverage_report(spark: SparkSession, source: Source,
                                out_dir: str | None = None,
                                city: str = demand.DEFAULT_CITY) -> DataFrame:
    """Writes sellers per category (both ways), the coverage total and the gaps of
    ``city``; returns the gaps (sold categories no local seller offers)."""
    out = _out(spark, out_dir, "city_seller_coverage_report")
    m = marketplace(spark, source)
    per_category = coverage.city_sellers_per_category(spark, m, city).checkpoint()
    write_csv_report(per_category, f"{out}/city_sellers_per_category",
                     [F.col("sellers_number").desc(),
                      F.col("product_category_name").asc_nulls_last()])
    covered = coverage.city_category_coverage(spark, m, city).checkpoint()
    write_csv_report(covered, f"{out}/city_category_coverage",
                     [F.col("sellers_count").desc(),
                      F.col("product_category_name").asc_nulls_last()])
    total = covered.groupBy("seller_city").agg(
        F.sum("sellers_count").cast("bigint").alias("seller_category_pairs"))
    write_csv_report(total, f"{out}/city_coverage_total")
    gaps = keyed_anti_join(demand.sold_categories(spark, m), covered,
                           "product_category_name").checkpoint()
    write_csv_report(gaps, f"{out}/city_category_gaps", [F.col("product_category_name")])
    return gaps


def payment_type_report(spark: SparkSession, source: Source,
                        out_dir: str | None = None) -> DataFrame:
    """Payment-by-line pairs per payment type, written out."""
    out = _out(spark, out_dir, "payment_type_report")
    rows = payments.payment_type_popularity(spark, source).checkpoint()
    write_csv_report(rows, f"{out}/payment_type_popularity",
                     [F.col("count_of_orders").desc(), F.col("payment_type").asc_nulls_last()])
    return rows


def category_review_report(spark: SparkSession, source: Source,
                           out_dir: str | None = None,
                           rows_written: int = REVIEW_REPORT_ROWS) -> DataFrame:
    """Credited reviews per category and score; the first ``rows_written`` rows by
    score then count (both descending) are written out."""
    out = _out(spark, out_dir, "category_review_report")
    rows = reviews.category_review_scores(spark, source).checkpoint()
    best_first = [F.col("review_score").desc(), F.col("count_of_reviews").desc(),
                  F.col("product_category_name").asc()]
    write_csv_report(top_k(rows, rows_written, best_first), f"{out}/category_review_scores",
                     best_first)
    return rows


def export_report_csv(spark: SparkSession, source: Source, out_dir: str | None = None) -> DataFrame:
    """Export city-by-category demand as one headered CSV file in a new folder.

    Returns the exported file read back with a header, every column as text
    (an empty field reads as null), as a consumer of the export sees it.
    """
    out = _out(spark, out_dir, "export_report_csv")
    write_csv_report(demand.city_category_demand(spark, source), f"{out}/city_category_demand")
    return read_csv_table(spark, f"{out}/city_category_demand")


# The same results in SQL (DuckDB), with the default parameters; the tests
# check each query against its statement.
CITY_PRESENCE_REPORT_SQL = f"""
SELECT 'customer_cities' AS report, customer_city AS city, customer_city_count AS city_count
FROM ({geography.TOP_CUSTOMER_CITIES_SQL}) c
UNION ALL
SELECT 'seller_cities' AS report, seller_city AS city, seller_city_count AS city_count
FROM ({geography.TOP_SELLER_CITIES_SQL}) s
"""

EXPORT_REPORT_CSV_SQL = f"""
SELECT customer_city, product_category_name, CAST(line_count AS VARCHAR) AS line_count
FROM ({demand.CITY_CATEGORY_DEMAND_SQL}) d
"""
