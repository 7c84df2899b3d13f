"""Feeds arriving in pieces, in any order and over several runs, end in the same result."""

import os
from datetime import date, datetime as t
from unittest.mock import MagicMock

import pytest
from pyspark.sql import Row

from marketlens.streaming import matching
from oracle import assert_same_rows
from table_folders import data_dir


def deal(spark, folder, name, parts, since=0):
    """Writes a table's rows to files that arrive one after another, latest orders first."""
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").toPandas()
    rows = rows.sort_values("order_id" if name == "payments" else "order_purchase_timestamp", ascending=False)
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    size = len(rows) // 4 + 1
    for i in parts:
        path = f"{folder}/{name}.parquet/{i}.parquet"
        rows.iloc[i * size:(i + 1) * size].to_parquet(path, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + since + i,) * 2)


@pytest.mark.parametrize("query,sql", [
    (matching.late_delivery_alerts, matching.LATE_DELIVERY_ALERTS_SQL),
    (matching.streaming_order_payments, matching.STREAMING_ORDER_PAYMENTS_SQL)],
    ids=["alerts", "payments"])
def test_stopped_and_resumed(spark, scratch, query, sql):
    out = os.path.join(scratch, "out")
    deal(spark, scratch, "purchases", [2, 1])
    deal(spark, scratch, "payments", [0, 1])
    before = query(spark, scratch, out, files_per_batch=1).count()
    deal(spark, scratch, "purchases", [0, 3], since=100)
    deal(spark, scratch, "payments", [2, 3], since=100)
    found = query(spark, scratch, out, files_per_batch=1)
    assert 0 < before < found.count()
    assert_same_rows(found, data_dir("sf0.001"), sql)


def test_alert_when_the_day_after_begins(spark, scratch):
    """Made-up orders promised for 5 March; the clock reaches 6 March to the microsecond."""
    schema = ("order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
              "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")

    def arrive(*rows):
        some = spark.createDataFrame(list(rows), schema)
        some.coalesce(1).write.mode("append").parquet(f"{scratch}/purchases.parquet")

    promised, out = t(2023, 3, 5), os.path.join(scratch, "out")
    arrive(("open", "c", "shipped", t(2023, 3, 1), None, promised),
           ("in time", "c", "delivered", t(2023, 3, 5, 23, 59, 59, 999999), t(2023, 3, 5, 23), promised),
           ("late", "c", "delivered", t(2023, 3, 1), t(2023, 3, 6), promised),
           ("given up", "c", "canceled", t(2023, 3, 1), None, promised))
    assert matching.late_delivery_alerts(spark, scratch, out).count() == 0
    arrive(("clock", "c", "canceled", t(2023, 3, 6), None, promised))
    assert {r.order_id for r in matching.late_delivery_alerts(spark, scratch, out).collect()} == {"open", "late"}


def test_state_calls_per_order():
    """Each call to the state store is a round trip: three for an order that waits, one for its alert."""
    handle, clock = MagicMock(), MagicMock()
    order = handle.getValueState.return_value
    order.exists.return_value = False
    clock.getCurrentWatermarkInMs.return_value = 0
    alerts = matching.OverdueOrders()
    alerts.init(handle)
    row = Row(order_id="made up", customer_id="c", promised_day=date(2023, 3, 5))
    assert list(alerts.handleInputRows(("made up",), iter([row]), clock)) == []
    assert len(order.method_calls) == 2 and handle.registerTimer.call_count == 1
    order.get.return_value = order.update.call_args.args[0]
    order.reset_mock()
    assert list(alerts.handleExpiredTimer(("made up",), clock, None)) == [row]
    assert len(order.method_calls) == 1
