"""Hot keys: one person holds a third of all orders, one city most of them.

The rows are made up for the test.  With a small ``hot_rows`` the hot person
and city are tagged through the broadcast list of hot keys; results must
equal a plain count.
"""

import contextlib
import io
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.plans import geography
from marketlens.sources.tables import Marketplace

ROWS = 3000


@pytest.fixture()
def skewed(spark):
    ids = spark.range(ROWS)
    buyers = ids.select(
        F.concat(F.lit("c"), F.col("id").cast("string")).alias("customer_id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot-person"))
        .otherwise(F.concat(F.lit("u"), (F.col("id") % 500).cast("string")))
        .alias("customer_unique_id"),
        F.when(F.col("id") % 10 < 7, F.lit("big city"))
        .when(F.col("id") % 10 == 7, F.lit(None))
        .otherwise(F.concat(F.lit("town "), (F.col("id") % 7).cast("string")))
        .alias("customer_city"))
    purchases = ids.select(F.concat(F.lit("o"), F.col("id").cast("string")).alias("order_id"),
                           F.concat(F.lit("c"), F.col("id").cast("string")).alias("customer_id"))
    return Marketplace(spark, frames={"buyers": buyers, "purchases": purchases})


def test_hot_keys_are_tagged_exactly(spark, skewed):
    got = geography.customer_order_counts(spark, skewed, hot_rows=100)
    rows = got.collect()
    per_person = Counter(r.customer_unique_id for r in rows)
    assert all(r.orders_count == per_person[r.customer_unique_id] for r in rows)
    assert per_person["hot-person"] == ROWS // 3
    assert len(rows) == ROWS
    profile = geography.customer_city_profile(spark, skewed, hot_rows=100).collect()
    per_city = Counter(r.customer_city for r in profile)
    assert all(r.customer_city_count == per_city[r.customer_city] for r in profile)
    assert all(r.orders_count == per_person[r.customer_unique_id] for r in profile)
    assert None not in per_city and per_city["big city"] == 2100


def test_hot_keys_skip_the_shuffled_join(spark, skewed):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = geography.customer_order_counts(spark, skewed, hot_rows=100)
        df.collect()
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        plan = out.getvalue()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
    default = geography.customer_order_counts(spark, skewed)
    assert Counter(map(tuple, default.collect())) == Counter(map(tuple, df.collect()))
