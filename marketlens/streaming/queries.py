"""Streaming versions of the marketplace counts.

Each function streams one table (older files first) against the other tables read
as static DataFrames, processes everything available
(``trigger(availableNow=True)``) and returns the current result read back
from its sink.  The static sides are joined or aggregated once per run and
stored in buckets of the join key, so micro-batches neither recompute nor
shuffle them; Spark broadcasts a side of a join only when it measures it as
small.
Calling again with the same ``out_dir`` restarts from the checkpoint there:
rows already processed are neither lost nor counted twice.  ``out_dir``
defaults to a new folder under the shared checkpoint folder.

State: aggregates keep one row per group.  De-duplication of re-sent rows
keeps every key it has seen, because a copy can arrive at any time; a bound on
lateness would drop rows that are merely out of order.  The RocksDB state store
(see :data:`marketlens.session.RECOMMENDED_CONF`) holds that state on local
disk with checkpointed changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.payments import lines_per_order
from marketlens.session import fresh_folder
from marketlens.sources.tables import Source, marketplace
from marketlens.streaming.sinks import (compact_changelog, latest_rows, read_stream, run_append,
                                        run_changelog, stored_by_key)

# Changelog layout of each running count: key columns, value columns, schema.
DEMAND_LAYOUT = (("customer_city", "product_category_name"), ("line_count",),
                 "customer_city string, product_category_name string, line_count bigint")
PAYMENT_LAYOUT = (("payment_type",), ("count_of_orders",),
                  "payment_type string, count_of_orders bigint")
REVIEW_LAYOUT = (("product_category_name", "review_score"), ("count_of_reviews",),
                 "product_category_name string, review_score int, count_of_reviews bigint")
DAILY_LAYOUT = (("purchase_date",), ("orders",), "purchase_date date, orders bigint")


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir or fresh_folder(spark, name)).rstrip("/")


def _current(spark: SparkSession, out: str, layout: tuple, compact: bool) -> DataFrame:
    """The running count's current rows, after compacting its changelog if asked."""
    if compact:
        compact_changelog(spark, out, *layout)
    return latest_rows(spark, out, *layout)


def streaming_city_category_demand(spark: SparkSession, source: Source,
                                   out_dir: str | None = None,
                                   files_per_batch: int | None = None,
                                   compact: bool = False) -> DataFrame:
    """Order lines per (buyer city, category), kept current while lines stream in.

    ``compact`` snapshots the changelog after the run (see
    :func:`marketlens.streaming.sinks.compact_changelog`).
    """
    m = marketplace(spark, source)
    out = _out(spark, out_dir, "streaming_city_category_demand")
    orders = (m.purchases.select("order_id", "customer_id")
              .join(m.buyers.select("customer_id", "customer_city"), "customer_id", "inner")
              .select("order_id", "customer_city"))
    products = m.products.select("product_id", "product_category_name")
    lines = read_stream(spark, m.path("order_lines"), files_per_batch).select(
        "order_id", "product_id")
    with stored_by_key(orders, "order_id") as stored:
        demand = (lines.join(products, "product_id", "inner").join(stored, "order_id", "inner")
                  .groupBy("customer_city", "product_category_name")
                  .agg(F.count("product_category_name").alias("line_count")))
        run_changelog(demand, out)
    return _current(spark, out, DEMAND_LAYOUT, compact)


def streaming_payment_type_counts(spark: SparkSession, source: Source,
                                  out_dir: str | None = None,
                                  files_per_batch: int | None = None,
                                  compact: bool = False) -> DataFrame:
    """Payment-by-line pairs per payment type, kept current while payments stream in."""
    m = marketplace(spark, source)
    out = _out(spark, out_dir, "streaming_payment_type_counts")
    payments = read_stream(spark, m.path("payments"), files_per_batch).select(
        "order_id", "payment_type")
    with stored_by_key(lines_per_order(m.order_lines), "order_id") as line_counts:
        counts = (payments.join(line_counts, "order_id", "inner")
                  .groupBy("payment_type").agg(F.sum("lines").cast("bigint").alias("count_of_orders")))
        run_changelog(counts, out)
    return _current(spark, out, PAYMENT_LAYOUT, compact)


def streaming_category_review_scores(spark: SparkSession, source: Source,
                                     out_dir: str | None = None,
                                     files_per_batch: int | None = None,
                                     compact: bool = False) -> DataFrame:
    """Credited reviews per (category, score), kept current while reviews stream in.

    A review repeated in a later batch is dropped before it is credited, so
    each credited (product, order, review, score, category) row counts once.
    """
    m = marketplace(spark, source)
    out = _out(spark, out_dir, "streaming_category_review_scores")
    lines = m.order_lines.select("order_id", "product_id").dropna(how="any").distinct()
    products = m.products.select("product_id", "product_category_name").dropna(how="any")
    credits = lines.join(products, "product_id", "inner")
    reviews = (read_stream(spark, m.path("reviews"), files_per_batch)
               .select("review_id", "order_id", "review_score").dropna(how="any")
               .dropDuplicates(["review_id", "order_id", "review_score"]))
    with stored_by_key(credits, "order_id") as stored:
        counts = (reviews.join(stored, "order_id", "inner")
                  .groupBy("product_category_name", "review_score")
                  .agg(F.count(F.lit(1)).alias("count_of_reviews")))
        run_changelog(counts, out)
    return _current(spark, out, REVIEW_LAYOUT, compact)


def streaming_order_dedup_sink(spark: SparkSession, source: Source,
                               out_dir: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Land the purchases feed in an order table, each order id exactly once.

    Every order id seen stays in state, so a copy re-sent however late is
    still dropped and a first copy never is.
    """
    m = marketplace(spark, source)
    out = _out(spark, out_dir, "streaming_order_dedup_sink")
    feed = (read_stream(spark, m.path("purchases"), files_per_batch)
            .where(F.col("order_id").isNotNull()))
    run_append(feed.dropDuplicates(["order_id"]), out)
    return spark.read.parquet(f"{out}/sink")


def streaming_daily_order_counts(spark: SparkSession, source: Source,
                                 out_dir: str | None = None,
                                 files_per_batch: int | None = None,
                                 compact: bool = False) -> DataFrame:
    """Distinct orders per purchase date, kept current while purchases stream in.

    Every order counts, however late it arrives, and once, however often it
    is sent: the order ids seen stay in state.
    """
    m = marketplace(spark, source)
    out = _out(spark, out_dir, "streaming_daily_order_counts")
    purchases = (read_stream(spark, m.path("purchases"), files_per_batch)
                 .where(F.col("order_id").isNotNull())
                 .withColumn("purchase_date", F.to_date("order_purchase_timestamp")))
    counts = (purchases.dropDuplicates(["order_id", "purchase_date"])
              .groupBy("purchase_date")
              .agg(F.count(F.lit(1)).alias("orders")))
    run_changelog(counts, out)
    return _current(spark, out, DAILY_LAYOUT, compact)


# The same final results in SQL (DuckDB), once the whole feed is processed;
# the tests check each query against its statement.
STREAMING_ORDER_DEDUP_SINK_SQL = """
SELECT DISTINCT * FROM purchases WHERE order_id IS NOT NULL
"""

STREAMING_DAILY_ORDER_COUNTS_SQL = """
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM purchases WHERE order_id IS NOT NULL GROUP BY 1
"""
