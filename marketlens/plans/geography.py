"""Where buyers and sellers are.

Buyer-side counts are counts of *orders* joined to buyer accounts (a person
with three orders from a city adds three), which is how the marketplace has
always sized its cities.  City strings are compared exactly as stored: case,
spaces and accents distinguish cities.

Plan notes: per-person and per-city counts are attached to the order rows by
a partial aggregate joined back (see :func:`marketlens.operators.attach_counts`).
One city holds a large share of buyers and a person may hold many accounts:
keys with more than ``hot_rows`` orders are broadcast (there are at most
rows / hot_rows of them) and tagged where their rows are, so no task
receives a whole hot key, as a window over the key would do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import HOT_KEY_ROWS, attach_counts, count_per_key_joined_back, top_k
from marketlens.sources.tables import Source, marketplace

DEFAULT_K = 20
# log2 of the register count of the HLL sketches: 14 gives a relative
# standard error of about 0.8%, well inside a 5% band; small groups stay in
# the sketch's exact list mode.
SKETCH_LG_K = 14


def _buyer_orders(spark: SparkSession, source: Source) -> DataFrame:
    m = marketplace(spark, source)
    buyers = m.buyers.select("customer_id", "customer_unique_id", "customer_city")
    return buyers.join(m.purchases.select("customer_id", "order_id"), "customer_id", "inner")


def customer_order_counts(spark: SparkSession, source: Source,
                          hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Each buyer order tagged with the total orders of the same person.

    Buyers join purchases on ``customer_id``; rows with a null person are
    dropped; repeated purchase rows count again.  A person with more than
    ``hot_rows`` orders is tagged without a shuffle on the person.
    """
    orders = _buyer_orders(spark, source)
    tagged = count_per_key_joined_back(orders, "customer_unique_id", "orders_count", hot_rows)
    return tagged.select("customer_unique_id", "orders_count", "customer_id",
                         "customer_city", "order_id")


def customer_city_profile(spark: SparkSession, source: Source,
                          hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Each person-tagged order with the number of such orders from its city.

    Rows with a null city are dropped.  Both counts are aggregated straight
    from the buyer orders (a person's count over all their orders, a city's
    over its orders with a known person) and attached to the order rows; a
    person or city with more than ``hot_rows`` orders is attached without a
    shuffle on that key.
    """
    orders = _buyer_orders(spark, source).where(F.col("customer_unique_id").isNotNull())
    per_person = orders.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders_count"))
    local = orders.where(F.col("customer_city").isNotNull())
    per_city = local.groupBy("customer_city").agg(F.count(F.lit(1)).alias("customer_city_count"))
    tagged = attach_counts(attach_counts(local, per_person, "customer_unique_id", "orders_count",
                                         hot_rows),
                           per_city, "customer_city", "customer_city_count", hot_rows)
    return tagged.select("customer_city", "customer_city_count", "customer_unique_id",
                         "orders_count", "customer_id", "order_id")


def _customer_city_counts(spark: SparkSession, source: Source) -> DataFrame:
    orders = _buyer_orders(spark, source).where(
        F.col("customer_unique_id").isNotNull() & F.col("customer_city").isNotNull())
    return orders.groupBy("customer_city").agg(F.count(F.lit(1)).alias("customer_city_count"))


def top_customer_cities(spark: SparkSession, source: Source,
                        k: int | None = DEFAULT_K) -> DataFrame:
    """The ``k`` buyer cities with the most person-tagged orders, ties by city."""
    return top_k(_customer_city_counts(spark, source), k,
                 [F.col("customer_city_count").desc(), F.col("customer_city").asc()])


def _seller_city_counts(spark: SparkSession, source: Source) -> DataFrame:
    m = marketplace(spark, source)
    return m.merchants.groupBy("seller_city").agg(F.count("seller_id").alias("seller_city_count"))


def top_seller_cities(spark: SparkSession, source: Source,
                      k: int | None = DEFAULT_K) -> DataFrame:
    """The ``k`` seller cities with the most registered sellers; a null city is a group."""
    return top_k(_seller_city_counts(spark, source), k,
                 [F.col("seller_city_count").desc(), F.col("seller_city").asc_nulls_last()])


def customers_by_order_count(spark: SparkSession, source: Source) -> DataFrame:
    """How many persons placed each number of orders."""
    per_person = (_buyer_orders(spark, source).where(F.col("customer_unique_id").isNotNull())
                  .groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("orders_count")))
    return per_person.groupBy("orders_count").agg(F.count(F.lit(1)).alias("persons"))


def city_buyers_and_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Per city, buyer order count next to registered seller count (full outer)."""
    buyers = _customer_city_counts(spark, source).withColumnRenamed("customer_city", "city")
    sellers = (_seller_city_counts(spark, source).where(F.col("seller_city").isNotNull())
               .withColumnRenamed("seller_city", "city"))
    return buyers.join(sellers, "city", "full_outer").select(
        "city", "customer_city_count", "seller_city_count")


def approx_distinct_persons_per_city(spark: SparkSession, source: Source,
                                     lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct persons per buyer city (null city is a group).

    Each group is summarised by a DataSketches HLL sketch, which stays a
    short exact list while a group is small and never exceeds 2^lg_k
    registers, so partial sketches shuffled per group and task stay small.
    """
    return (_buyer_orders(spark, source).groupBy("customer_city")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", lg_k))
                 .alias("persons_estimate")))


# The same results in SQL (DuckDB), with the default parameters; the tests
# check each query against its statement.
CUSTOMER_ORDER_COUNTS_SQL = """
SELECT b.customer_unique_id,
       CAST(count(*) OVER (PARTITION BY b.customer_unique_id) AS BIGINT) AS orders_count,
       b.customer_id, b.customer_city, p.order_id
FROM buyers b JOIN purchases p ON b.customer_id = p.customer_id
WHERE b.customer_unique_id IS NOT NULL
"""

CUSTOMER_CITY_PROFILE_SQL = f"""
SELECT customer_city,
       CAST(count(*) OVER (PARTITION BY customer_city) AS BIGINT) AS customer_city_count,
       customer_unique_id, orders_count, customer_id, order_id
FROM ({CUSTOMER_ORDER_COUNTS_SQL}) q WHERE customer_city IS NOT NULL
"""

TOP_CUSTOMER_CITIES_SQL = f"""
SELECT DISTINCT customer_city, customer_city_count FROM ({CUSTOMER_CITY_PROFILE_SQL}) q
ORDER BY customer_city_count DESC, customer_city ASC LIMIT {DEFAULT_K}
"""

TOP_SELLER_CITIES_SQL = f"""
SELECT seller_city, CAST(count(seller_id) AS BIGINT) AS seller_city_count
FROM merchants GROUP BY seller_city
ORDER BY seller_city_count DESC, seller_city ASC NULLS LAST LIMIT {DEFAULT_K}
"""

CUSTOMERS_BY_ORDER_COUNT_SQL = f"""
SELECT orders_count, CAST(count(*) AS BIGINT) AS persons FROM (
  SELECT DISTINCT customer_unique_id, orders_count FROM ({CUSTOMER_ORDER_COUNTS_SQL}) q) d
GROUP BY orders_count
"""

CITY_BUYERS_AND_SELLERS_SQL = f"""
WITH c AS (SELECT DISTINCT customer_city AS city, customer_city_count
           FROM ({CUSTOMER_CITY_PROFILE_SQL}) q),
     s AS (SELECT seller_city AS city, CAST(count(seller_id) AS BIGINT) AS seller_city_count
           FROM merchants WHERE seller_city IS NOT NULL GROUP BY seller_city)
SELECT coalesce(c.city, s.city) AS city, c.customer_city_count, s.seller_city_count
FROM c FULL OUTER JOIN s ON c.city = s.city
"""
