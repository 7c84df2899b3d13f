"""Delay quantiles stay within one rank in a hundred, however the days were added; amounts are exact."""

import os
from decimal import Decimal

import pytest

from marketlens.plans.deliveries import QUANTILES, delivery_delay_quantiles
from marketlens.plans.payments import order_payment_reconciliation
from marketlens.sources.tables import Marketplace
from oracle import duckdb_rows
from table_folders import data_dir

DELAYS = """
SELECT DISTINCT seller_city, order_id,
       date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400e6 AS delay
FROM purchases JOIN order_lines USING (order_id) JOIN merchants USING (seller_id)
WHERE order_delivered_customer_date IS NOT NULL
"""


def check(found, folder):
    delays = {}
    for city, _, delay in duckdb_rows(folder, DELAYS)[1]:
        delays.setdefault(city, []).append(delay)
    assert {r.seller_city: r.deliveries for r in found} == {c: len(d) for c, d in delays.items()}
    for r in found:
        own = delays[r.seller_city]
        assert r.p50 <= r.p90 <= r.p99
        for name, share in QUANTILES.items():
            below = sum(d < r[name] for d in own) / len(own)
            upto = sum(d <= r[name] + 1e-9 for d in own) / len(own)
            assert below <= share + 0.01 and upto >= share - 0.01


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_delay_quantiles(spark, scale):
    check(delivery_delay_quantiles(spark, data_dir(scale)).collect(), data_dir(scale))


def test_delays_added_period_by_period(spark, scratch):
    folder, out = data_dir("sf0.01"), os.path.join(scratch, "days")
    first = delivery_delay_quantiles(spark, folder, out, until="2022-06-01").collect()
    found = delivery_delay_quantiles(spark, folder, out, since="2022-06-01").collect()
    assert 0 < sum(r.deliveries for r in first) < sum(r.deliveries for r in found)
    check(found, folder)
    with pytest.raises(Exception, match="(?i)exist"):
        delivery_delay_quantiles(spark, folder, out, since="2022-06-01")


def test_amounts_are_exact(spark, scratch):
    """Made-up amounts: halves, repeats, missing sides and values no one can have paid."""
    nan, huge = float("nan"), 1e15
    lines = [("a", 1, 0.1, 0.2), ("a", 1, 0.1, 0.2), ("a", 2, 1.005, 0.0), ("b", 1, None, nan), ("c", 1, 5.0, 1.0)]
    payments = [("a", 1, 1.31), ("b", 1, huge), ("b", 2, float("-inf")), ("d", 1, -0.125), ("c", 1, 6.0), ("c", 1, 6.0)]
    m = Marketplace(spark, frames={
        "order_lines": spark.createDataFrame(
            lines, "order_id string, order_item_id int, price double, freight_value double"),
        "payments": spark.createDataFrame(payments, "order_id string, payment_sequential int, payment_value double")})
    out = os.path.join(scratch, "sums")
    found = {r[0]: tuple(r)[1:] for r in order_payment_reconciliation(spark, m, out).collect()}
    d = Decimal
    assert found == {"a": (d("1.31"), d("1.31"), d("0.00"), 0), "b": (d("0.00"), d("0.00"), d("0.00"), 4),
                     "c": (d("6.00"), d("6.00"), d("0.00"), 0), "d": (None, d("-0.13"), d("-0.13"), 0)}
    assert {r.order_id for r in spark.read.parquet(f"{out}/to_review").collect()} == {"b", "d"}
