"""How sellers deliver: delays per seller city, and a scorecard per seller.

Plan notes: delays are summed up in quantile sketches, one per seller city and
delivery day, which are stored and can be merged.  A new day adds its own rows
and old orders are never read again.  For the scorecard, lines are first added up per
order and seller, so the largest seller's lines never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import fresh_folder
from marketlens.sources.tables import Source, marketplace

# Size of a sketch: at 1,600 the rank of an estimate is off by about 0.2% of the deliveries.
SKETCH_SIZE = 1600
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_delay_summaries(spark: SparkSession, source: Source, since: str | None = None,
                          until: str | None = None) -> DataFrame:
    """``(seller_city, delivery_day, deliveries, delays)``: a sketch of the delays of each day.

    A delivery is an order that reached its buyer, once for each city that a seller
    of its lines is based in; a null city is a value of its own.  The delay is in days
    after the promised date, negative if early.  Only deliveries from day ``since``
    on and before day ``until`` are read, as far as given.
    """
    m = marketplace(spark, source)
    delivered = m.purchases.where("order_delivered_customer_date is not null")
    if since is not None:
        delivered = delivered.where(F.col("order_delivered_customer_date") >= F.to_date(F.lit(since)))
    if until is not None:
        delivered = delivered.where(F.col("order_delivered_customer_date") < F.to_date(F.lit(until)))
    late_by = F.timestamp_diff("MICROSECOND", "order_estimated_delivery_date", "order_delivered_customer_date")
    delivered = delivered.select("order_id", F.to_date("order_delivered_customer_date").alias("delivery_day"),
                                 (late_by / F.lit(86_400e6)).alias("delay"))
    sellers = m.order_lines.select("order_id", "seller_id").join(
        m.merchants.select("seller_id", "seller_city"), "seller_id").select("order_id", "seller_city")
    deliveries = delivered.join(sellers, "order_id").dropDuplicates(["order_id", "seller_city"])
    return deliveries.groupBy("seller_city", "delivery_day").agg(
        F.count(F.lit(1)).alias("deliveries"), F.kll_sketch_agg_double("delay", SKETCH_SIZE).alias("delays"))


def merged_delay_quantiles(summaries: DataFrame) -> DataFrame:
    """Deliveries and delay quantiles per seller city, from daily summaries alone."""
    merged = summaries.groupBy("seller_city").agg(
        F.sum("deliveries").alias("deliveries"), F.kll_merge_agg_double("delays", SKETCH_SIZE).alias("delays"))
    return merged.select("seller_city", "deliveries", *[
        F.kll_sketch_get_quantile_double("delays", F.lit(share)).alias(name) for name, share in QUANTILES.items()])


def delivery_delay_quantiles(spark: SparkSession, source: Source, out_dir: str | None = None,
                             since: str | None = None, until: str | None = None) -> DataFrame:
    """Typical (``p50``) and worst (``p90``, ``p99``) delivery delays per seller city.

    Adds the summaries of the days from ``since`` to before ``until`` (default: all)
    to the folder ``out_dir`` and derives the result from all summaries there.  A
    period that was added before is refused.
    """
    out = (out_dir or fresh_folder(spark, "delivery_delay_summaries")).rstrip("/")
    daily_delay_summaries(spark, source, since, until).write.parquet(f"{out}/period={since}_{until}")
    return merged_delay_quantiles(spark.read.parquet(out))


def seller_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Sales, late deliveries and review scores of every registered seller.

    ``late_share`` is over the seller's orders with a delivery date: delivered on a later
    day than promised.  ``average_score`` is over all scored reviews of their orders.
    An order counts once for each of its sellers.  Both are null if there is nothing to judge;
    repeated rows count once.
    """
    m = marketplace(spark, source)
    price = F.when(F.isnan("price"), 0.0).otherwise(F.coalesce("price", F.lit(0.0)))
    sales = (m.order_lines.select("order_id", "order_item_id", "seller_id", "price")
             .dropDuplicates(["order_id", "order_item_id"]).groupBy("order_id", "seller_id")
             .agg(F.count(F.lit(1)).alias("units"), F.sum(price).alias("revenue")))
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    deliveries = m.purchases.select("order_id", late.cast("int").alias("late")).dropDuplicates(["order_id"])
    scores = (m.reviews.select("order_id", "review_id", "review_score").dropDuplicates(["order_id", "review_id"])
              .groupBy("order_id").agg(F.sum("review_score").alias("score"), F.count("review_score").alias("reviews")))
    cards = (sales.join(deliveries, "order_id", "left").join(scores, "order_id", "left").groupBy("seller_id")
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
                  F.avg("late").alias("late_share"),
                  F.try_divide(F.sum("score"), F.sum("reviews")).alias("average_score")))
    return (m.merchants.select("seller_id", "seller_city").join(cards, "seller_id", "left")
            .fillna(0, ["orders", "units", "revenue"])
            .select("seller_id", "seller_city", "orders", "units", "revenue", "late_share", "average_score"))


# The same result in SQL (DuckDB); the tests check the query against it.
SELLER_SCORECARD_SQL = """
WITH lines AS (SELECT DISTINCT order_id, order_item_id, seller_id, price FROM order_lines),
sales AS (
  SELECT seller_id, count(DISTINCT order_id) AS orders, count(*) AS units,
         sum(CASE WHEN isnan(price) THEN 0 ELSE coalesce(price, 0) END) AS revenue
  FROM lines GROUP BY seller_id),
sold AS (SELECT DISTINCT seller_id, order_id FROM lines),
late AS (
  SELECT seller_id, avg(CAST(CAST(order_delivered_customer_date AS DATE)
                             > CAST(order_estimated_delivery_date AS DATE) AS INTEGER)) AS late_share
  FROM sold JOIN (SELECT DISTINCT order_id, order_delivered_customer_date, order_estimated_delivery_date
                  FROM purchases) p USING (order_id) GROUP BY seller_id),
scores AS (
  SELECT seller_id, avg(review_score) AS average_score
  FROM sold JOIN (SELECT DISTINCT review_id, order_id, review_score FROM reviews) r USING (order_id)
  GROUP BY seller_id)
SELECT seller_id, seller_city, coalesce(orders, 0) AS orders, coalesce(units, 0) AS units,
       coalesce(revenue, 0) AS revenue, late_share, average_score
FROM merchants LEFT JOIN sales USING (seller_id) LEFT JOIN late USING (seller_id)
LEFT JOIN scores USING (seller_id)
"""
