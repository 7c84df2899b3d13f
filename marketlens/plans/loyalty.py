"""Do buyers come back?  Persons over time, across all their accounts.

A person is a non-null ``customer_unique_id``; orders of accounts that are
missing from buyers have none and drop out.  Order status is ignored.

Plan notes: retention needs one row per person, holding the few months in
which they ordered, so one shuffle serves both the start of the cohort and the
later months.  The last review before an order comes from one pass over each person's
orders and reviews in order of time, without a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.sources.tables import Marketplace, Source, marketplace


def _persons_orders(m: Marketplace, *columns: str) -> DataFrame:
    persons = m.buyers.select("customer_id", "customer_unique_id").dropna()
    return m.purchases.select("customer_id", *columns).join(persons, "customer_id").drop("customer_id")


def monthly_buyer_retention(spark: SparkSession, source: Source) -> DataFrame:
    """How many persons of each starting month order again in later months.

    One row per ``cohort_month`` (month of a person's first order) and
    ``months_later`` in which anyone of the cohort ordered; ``cohort_size``
    counts the whole cohort, ``persons`` those who ordered in that month.
    """
    orders = _persons_orders(marketplace(spark, source), "order_purchase_timestamp").select(
        "customer_unique_id", F.trunc("order_purchase_timestamp", "month").alias("month")).dropna()
    persons = orders.groupBy("customer_unique_id").agg(F.collect_set("month").alias("months"))
    cohorts = persons.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = (cohorts.groupBy("cohort_month", later.alias("months_later"))
              .agg(F.count(F.lit(1)).alias("persons")))
    # Everyone of a cohort ordered in its first month. One row per pair of months is left here.
    size = F.max(F.when(F.col("months_later") == 0, F.col("persons"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_later", size.alias("cohort_size"), "persons")


def last_review_before_order(spark: SparkSession, source: Source) -> DataFrame:
    """Each order with the last score its buyer had given before it, on any account.

    A review counts from its answer time on, but not for an order placed at that
    very moment.  Of reviews answered at one time the greatest review id, then
    order id, is the last.  Reviews without a score are passed over.
    """
    m = marketplace(spark, source)
    orders = _persons_orders(m, "order_id", "order_purchase_timestamp").dropDuplicates(["order_id"]).checkpoint()
    scored = m.reviews.select(
        "order_id", "review_id", "review_score", "review_answer_timestamp").dropna()
    nothing = F.lit(None)
    events = orders.select(
        "customer_unique_id", F.col("order_purchase_timestamp").alias("at"), "order_id",
        nothing.cast("string").alias("review_id"), nothing.cast("int").alias("review_score"),
    ).unionByName(scored.join(orders.select("order_id", "customer_unique_id"), "order_id").select(
        "customer_unique_id", F.col("review_answer_timestamp").alias("at"), "order_id", "review_id",
        "review_score"))
    review = F.when(F.col("review_id").isNotNull(), F.struct("review_id", "review_score", "at"))
    # Orders come first (null review ids) among the events of one moment.
    so_far = (Window.partitionBy("customer_unique_id").orderBy("at", F.asc_nulls_first("review_id"), "order_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.withColumn("last", F.last(review, ignorenulls=True).over(so_far))
            .where("review_id is null").select(
                "order_id", "customer_unique_id", F.col("at").alias("order_purchase_timestamp"),
                F.col("last.review_id").alias("last_review_id"),
                F.col("last.review_score").alias("last_review_score"),
                F.col("last.at").alias("last_review_at")))


# The same results in SQL (DuckDB); the tests check each query against its statement.
MONTHLY_BUYER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
  FROM purchases JOIN buyers USING (customer_id)
  WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
first AS (SELECT customer_unique_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_later,
       cohort_size, count(*) AS persons
FROM active JOIN first USING (customer_unique_id) JOIN sizes USING (cohort_month)
GROUP BY ALL
"""

LAST_REVIEW_BEFORE_ORDER_SQL = """
WITH orders AS (
  SELECT DISTINCT order_id, customer_unique_id, order_purchase_timestamp
  FROM purchases JOIN buyers USING (customer_id)
  WHERE customer_unique_id IS NOT NULL AND order_id IS NOT NULL),
scored AS (
  SELECT DISTINCT customer_unique_id, review_id, order_id, review_score, review_answer_timestamp
  FROM reviews JOIN orders USING (order_id) WHERE review_score IS NOT NULL AND review_id IS NOT NULL),
ranked AS (
  SELECT o.*, r.review_id, r.review_score, r.review_answer_timestamp,
         row_number() OVER (PARTITION BY o.order_id ORDER BY r.review_answer_timestamp DESC NULLS LAST,
                            r.review_id DESC, r.order_id DESC) AS place
  FROM orders o LEFT JOIN scored r ON r.customer_unique_id = o.customer_unique_id
                                  AND r.review_answer_timestamp < o.order_purchase_timestamp)
SELECT order_id, customer_unique_id, order_purchase_timestamp, review_id AS last_review_id,
       review_score AS last_review_score, review_answer_timestamp AS last_review_at
FROM ranked WHERE place = 1
"""
