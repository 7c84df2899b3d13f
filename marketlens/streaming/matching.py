"""Streams that follow single orders: alerts for late ones, and matched payments.

Both read their feeds to the end of what is available and return everything
emitted so far, read back from an exactly-once file sink.  Calling again with the same
``out_dir`` goes on from the checkpoint there.

State: nothing in the feeds says that an order is over, since copies and
payments may come any time later.  So an alerted order, an order waiting for payments and
a payment seen stay in state, held by the RocksDB state store.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from marketlens.session import apply_recommended_conf, fresh_folder
from marketlens.sources.tables import Source, marketplace
from marketlens.streaming.sinks import read_stream, run_append

ALERT = "order_id string, customer_id string, promised_day date"
NEVER_LATE = ("canceled", "unavailable")


class OverdueOrders(StatefulProcessor):
    """Emits an order once, when the feed's clock has passed its promised day."""

    def init(self, handle) -> None:
        self._handle = handle
        self._order = handle.getValueState("order", "customer_id string, promised_day date, alerted boolean")

    def handleInputRows(self, key, rows, timerValues):
        first = next(rows)
        if first.promised_day is None or self._order.exists():
            return  # an order that isn't late, or a copy of one that waits or was alerted
        next_day = datetime.combine(first.promised_day, datetime.min.time(), timezone.utc) + timedelta(days=1)
        due = int(next_day.timestamp() * 1000)
        alerted = timerValues.getCurrentWatermarkInMs() >= due
        self._order.update((first.customer_id, first.promised_day, alerted))
        if alerted:
            yield Row(order_id=key[0], customer_id=first.customer_id, promised_day=first.promised_day)
        else:
            self._handle.registerTimer(due)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        # A timer goes off once, and the order stays in state: nothing has to be noted.
        customer, day, _ = self._order.get()
        yield Row(order_id=key[0], customer_id=customer, promised_day=day)

    def close(self) -> None:
        pass


def _timer_session(spark: SparkSession) -> SparkSession:
    """A session for a query with timers, which need the RocksDB state store and times in UTC.

    The caller's own session keeps its settings.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    apply_recommended_conf(session)
    return session


def late_delivery_alerts(spark: SparkSession, source: Source, out_dir: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """One alert for each order that was not delivered by the end of its promised day.

    The clock is the latest purchase time received.  An alert is raised when it
    reaches the day after the promised one, or on arrival if it already has.  Canceled
    and unavailable orders raise none.  Only orders that can become late enter the state.
    """
    m = marketplace(spark, source)
    out = (out_dir or fresh_folder(spark, "late_delivery_alerts")).rstrip("/")
    promised, delivered = F.to_date("order_estimated_delivery_date"), F.to_date("order_delivered_customer_date")
    # Every row moves the clock, also one that is left out. Spark would leave rows out before it
    # looks at their time, unless the condition needs that time too.
    feed = (read_stream(_timer_session(spark), m.path("purchases"), files_per_batch)
            .withColumn("clock", F.col("order_purchase_timestamp").cast("timestamp"))
            .withWatermark("clock", "0 seconds"))
    late = (F.col("order_id").isNotNull() & ~F.col("order_status").isin(*NEVER_LATE)
            & (delivered.isNull() | (delivered > promised)))
    # The clock's own column goes no further: with it, Spark would drop rows that arrive behind the clock.
    alerts = (feed.where(late | F.col("clock").isNull())
              .select("order_id", "customer_id", F.when(late, promised).alias("promised_day")).groupBy("order_id")
              .transformWithState(OverdueOrders(), ALERT, "Append", "EventTime"))
    run_append(alerts, out)
    return spark.read.schema(ALERT).parquet(f"{out}/sink")


def streaming_order_payments(spark: SparkSession, source: Source, out_dir: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Payments with their orders, each emitted once both have arrived.

    One row per (order, payment number) however often either side is sent.  Payments
    without an order and orders without a payment wait in the join's state.
    """
    m = marketplace(spark, source)
    out = (out_dir or fresh_folder(spark, "streaming_order_payments")).rstrip("/")
    orders = read_stream(spark, m.path("purchases"), files_per_batch).select(
        "order_id", "customer_id", "order_purchase_timestamp")
    payments = read_stream(spark, m.path("payments"), files_per_batch).select(
        "order_id", "payment_sequential", "payment_type", "payment_value")
    # Copies are dropped after the join: one state of keys instead of one for each feed.
    matches = (payments.join(orders, "order_id").dropDuplicates(["order_id", "payment_sequential"])
               .select("order_id", "payment_sequential", "customer_id", "order_purchase_timestamp",
                       "payment_type", "payment_value"))
    run_append(matches, out)
    return spark.read.schema(matches.schema).parquet(f"{out}/sink")


# The same final results in SQL (DuckDB), once both feeds are processed; the
# tests check each query against its statement.
LATE_DELIVERY_ALERTS_SQL = """
SELECT DISTINCT order_id, customer_id, CAST(order_estimated_delivery_date AS DATE) AS promised_day
FROM purchases
WHERE order_status NOT IN ('canceled', 'unavailable')
  AND (order_delivered_customer_date IS NULL
       OR CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE))
  AND (SELECT max(order_purchase_timestamp) FROM purchases)
      >= CAST(order_estimated_delivery_date AS DATE) + INTERVAL 1 DAY
"""

STREAMING_ORDER_PAYMENTS_SQL = """
SELECT DISTINCT order_id, payment_sequential, customer_id, order_purchase_timestamp, payment_type, payment_value
FROM payments JOIN purchases USING (order_id)
"""
