"""How orders are paid, and whether they are paid in full.

The payment popularity count is a count of payment-by-line pairs: an order
paid in two parts with three lines adds six.  Orders without lines add
nothing, and purchases are not consulted.

Plan note: rather than materialising the payment x line fan-out and counting
it, both sides are counted per order first (payments per order and type,
lines per order; partial aggregates before the shuffle) and each pair of
counts contributes their product.  The result is identical, the join input
shrinks to a few rows per order, and an order with a huge number of
payments or lines is one row, not a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import fresh_folder
from marketlens.sources.tables import Source, marketplace

# Amounts of this size and more are taken for errors.
AMOUNT_LIMIT = 1e15


def lines_per_order(order_lines: DataFrame) -> DataFrame:
    """``(order_id, lines)``: number of line rows per order, repeats included."""
    return order_lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))


def payments_per_order(payments: DataFrame) -> DataFrame:
    """``(order_id, payment_type, payments)``: payment rows per order and type."""
    return (payments.groupBy("order_id", "payment_type")
            .agg(F.count(F.lit(1)).alias("payments")))


def payment_type_popularity(spark: SparkSession, source: Source) -> DataFrame:
    """Payment-by-order-line pairs per payment type (``count_of_orders``)."""
    m = marketplace(spark, source)
    pairs = payments_per_order(m.payments).join(lines_per_order(m.order_lines),
                                                "order_id", "inner")
    return (pairs.groupBy("payment_type")
            .agg(F.sum(F.col("payments") * F.col("lines")).cast("bigint")
                 .alias("count_of_orders")))


def _money(name: str) -> tuple:
    """Exact cents of a column of amounts (0 if unusable), and whether it is unusable."""
    # Spark counts NaN as greater than any number.
    usable = F.col(name).isNotNull() & (F.abs(name) < F.lit(AMOUNT_LIMIT))
    cents = F.when(usable, F.col(name)).otherwise(0.0).cast("decimal(28,2)")
    return cents, (~usable).cast("bigint")


def order_payment_reconciliation(spark: SparkSession, source: Source,
                                 out_dir: str | None = None) -> DataFrame:
    """What each order cost against what was paid for it, in exact cents.

    ``charged`` is price and freight of its lines, ``paid`` the sum of its payments; null
    without lines or payments.  A positive ``difference`` means overpaid.  Repeated
    lines and payments count once.  Null, NaN, infinite and absurdly large amounts
    count as 0 and are counted in ``unusable_amounts``.

    Writes two Parquet tables under ``out_dir`` (default: a new shared folder):
    ``orders``, the result, and ``to_review``, the orders whose difference is not
    0 or that have unusable amounts.
    """
    m = marketplace(spark, source)
    out = (out_dir or fresh_folder(spark, "order_payment_reconciliation")).rstrip("/")
    price, bad_price = _money("price")
    freight, bad_freight = _money("freight_value")
    value, bad_value = _money("payment_value")
    charged = (m.order_lines.dropDuplicates(["order_id", "order_item_id"]).groupBy("order_id")
               .agg(F.sum(price + freight).cast("decimal(28,2)").alias("charged"),
                    F.sum(bad_price + bad_freight).alias("bad_charges")))
    paid = (m.payments.dropDuplicates(["order_id", "payment_sequential"]).groupBy("order_id")
            .agg(F.sum(value).cast("decimal(28,2)").alias("paid"), F.sum(bad_value).alias("bad_payments")))
    nothing = F.lit(0).cast("decimal(28,2)")
    difference = F.coalesce("paid", nothing) - F.coalesce("charged", nothing)
    (charged.where("order_id is not null").join(paid.where("order_id is not null"), "order_id", "full")
     .select("order_id", "charged", "paid", difference.cast("decimal(28,2)").alias("difference"),
             (F.coalesce("bad_charges", F.lit(0)) + F.coalesce("bad_payments", F.lit(0)))
             .cast("bigint").alias("unusable_amounts"))
     .write.parquet(f"{out}/orders"))
    orders = spark.read.parquet(f"{out}/orders")
    orders.where("difference != 0 or unusable_amounts > 0").write.parquet(f"{out}/to_review")
    return orders


# The same results in SQL (DuckDB), with the default parameters; the tests
# check each query against its statement.
PAYMENT_TYPE_POPULARITY_SQL = """
SELECT p.payment_type, CAST(count(*) AS BIGINT) AS count_of_orders
FROM payments p JOIN order_lines l ON p.order_id = l.order_id
GROUP BY p.payment_type
"""

ORDER_PAYMENT_RECONCILIATION_SQL = """
WITH amounts AS (
  SELECT DISTINCT order_id, order_item_id AS item, 'price' AS kind, price AS amount FROM order_lines
  UNION ALL SELECT DISTINCT order_id, order_item_id, 'freight', freight_value FROM order_lines
  UNION ALL SELECT DISTINCT order_id, payment_sequential, 'payment', payment_value FROM payments),
checked AS (
  SELECT *, coalesce(abs(amount) < 1e15, false) AS usable FROM amounts WHERE order_id IS NOT NULL),
cents AS (
  SELECT *, CAST(CASE WHEN usable THEN round(amount, 2) ELSE 0 END AS DECIMAL(28, 2)) AS exact FROM checked),
sums AS (
  SELECT order_id, sum(exact) FILTER (WHERE kind != 'payment') AS charged,
         sum(exact) FILTER (WHERE kind = 'payment') AS paid,
         count(*) FILTER (WHERE NOT usable) AS unusable_amounts
  FROM cents GROUP BY order_id)
SELECT order_id, charged, paid, coalesce(paid, 0) - coalesce(charged, 0) AS difference, unusable_amounts
FROM sums
"""
