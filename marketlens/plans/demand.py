"""Category demand: which categories each buyer city buys.

Everything here starts from :func:`order_line_facts`, the order lines enriched
with the buyer's city and the product's category.  Demand is counted in order
lines (units), not orders, and repeated purchase rows count again, because
that is what the marketplace export delivers and what the downstream reports
have always shown.

Plan notes: each fact table is joined to its small dimension first (lines to
products, purchases to buyers) and the two results are joined on
``order_id``; with a category filter the few remaining lines are joined to
their orders and then to buyers instead.  Adaptive execution turns a join
into a broadcast only when the measured side is small and splits hot keys.
Aggregates run as partial aggregates before their shuffle, and filters on
city or category are pushed into the Parquet scans of buyers and products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import rank_within_groups, top_k
from marketlens.sources.tables import Source, marketplace

DEFAULT_CITY = "vila serena"
DEFAULT_CATEGORY = "linens_home"
DEFAULT_K = 20

FACT_COLUMNS = ("product_id", "order_id", "customer_id", "customer_city",
                "order_item_id", "seller_id", "product_category_name")


def order_line_facts(spark: SparkSession, source: Source, city: str | None = None,
                     category: str | None = None) -> DataFrame:
    """Order lines with the buyer's city and the product's category.

    Inner joins purchases-buyers (``customer_id``), then order_lines
    (``order_id``) and products (``product_id``).  A line whose order, buyer
    or product is missing drops out; order status is ignored; nothing is
    de-duplicated, so a repeated purchase row doubles its order's lines.
    ``city`` and ``category``, when given, keep only that exact buyer city or
    category; they are applied to the dimension scans before the joins.
    """
    m = marketplace(spark, source)
    buyers = m.buyers.select("customer_id", "customer_city")
    if city is not None:
        buyers = buyers.where(F.col("customer_city") == F.lit(city))
    products = m.products.select("product_id", "product_category_name")
    if category is not None:
        products = products.where(F.col("product_category_name") == F.lit(category))
    purchases = m.purchases.select("order_id", "customer_id")
    lines = m.order_lines.select("order_id", "order_item_id", "product_id", "seller_id")
    if category is not None and city is None:
        # The category leaves few lines: attach their orders, then their buyers,
        # instead of joining every order to its buyer first.
        facts = (lines.join(products, "product_id", "inner").join(purchases, "order_id", "inner")
                 .join(buyers, "customer_id", "inner"))
    else:
        # A city's orders leave few lines to look products up for.
        facts = (lines.join(purchases.join(buyers, "customer_id", "inner"), "order_id", "inner")
                 .join(products, "product_id", "inner"))
    return facts.select(*FACT_COLUMNS)


def sold_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Distinct categories among enriched order lines; a null category is one value."""
    m = marketplace(spark, source)
    orders = m.purchases.join(m.buyers, "customer_id", "left_semi").select("order_id")
    # Lines shrink to the products sold before any category is looked up.
    sold = (m.order_lines.select("order_id", "product_id").join(orders, "order_id", "left_semi")
            .select("product_id").distinct())
    return (sold.join(m.products.select("product_id", "product_category_name"), "product_id", "inner")
            .select("product_category_name").distinct())


def sold_category_count(spark: SparkSession, source: Source) -> DataFrame:
    """Number of distinct sold categories, counting a missing category as one value."""
    return sold_categories(spark, source).agg(F.count(F.lit(1)).alias("categories"))


def _demand(facts: DataFrame) -> DataFrame:
    return (facts.groupBy("customer_city", "product_category_name")
            .agg(F.count("product_category_name").alias("line_count")))


def city_category_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Order lines per (buyer city, category).

    Null city and null category form their own groups; ``line_count``
    counts lines with a non-null category, so a null-category group shows 0.
    """
    return _demand(order_line_facts(spark, source))


def top_cities_for_category(spark: SparkSession, source: Source,
                            category: str = DEFAULT_CATEGORY, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` buyer cities with the most order lines of ``category``.

    Ties are broken by city ascending, null city last.
    """
    demand = _demand(order_line_facts(spark, source, category=category))
    return top_k(demand, k, [F.col("line_count").desc(),
                             F.col("customer_city").asc_nulls_last()])


def category_demand_in_city(spark: SparkSession, source: Source,
                            city: str = DEFAULT_CITY) -> DataFrame:
    """Category demand of one buyer city, matched exactly (case, spaces, accents)."""
    demand = _demand(order_line_facts(spark, source, city=city))
    return demand.orderBy(F.col("line_count").desc(),
                          F.col("product_category_name").asc_nulls_last())


def top_cities_per_category(spark: SparkSession, source: Source,
                            k: int = DEFAULT_K) -> DataFrame:
    """For every sold category, its ``k`` buyer cities with the most lines, ranked."""
    demand = city_category_demand(spark, source).where(
        F.col("product_category_name").isNotNull())
    ranked = rank_within_groups(demand, ["product_category_name"],
                                [F.col("line_count").desc(),
                                 F.col("customer_city").asc_nulls_last()], k)
    return ranked.select("product_category_name", "rank", "customer_city", "line_count")


def top_categories_per_city(spark: SparkSession, source: Source,
                            k: int = DEFAULT_K) -> DataFrame:
    """For every buyer city (null included), its ``k`` categories with the most lines."""
    demand = city_category_demand(spark, source).where(
        F.col("product_category_name").isNotNull())
    ranked = rank_within_groups(demand, ["customer_city"],
                                [F.col("line_count").desc(),
                                 F.col("product_category_name").asc()], k)
    return ranked.select("customer_city", "rank", "product_category_name", "line_count")


def monthly_demand_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Lines, orders and persons by buyer city, category and month, with every subtotal.

    Unlike the other counts here, repeated rows count once.  A total over all cities
    has a null ``customer_city`` and ``all_cities`` true, and likewise for the
    others; a null with a false flag is a missing value.  Orders and persons
    are distinct within each row, so they don't add up over rows.
    """
    m = marketplace(spark, source)
    orders = m.purchases.select(
        "order_id", "customer_id",
        F.trunc("order_purchase_timestamp", "month").alias("purchase_month")).join(
        m.buyers.select("customer_id", "customer_unique_id", "customer_city"), "customer_id")
    lines = m.order_lines.select("order_id", "order_item_id", "product_id").join(
        m.products.select("product_id", "product_category_name"), "product_id")
    dimensions = ["customer_city", "product_category_name", "purchase_month"]
    # From here to the totals all rows of an order stay together: one shuffle.
    parts = (lines.join(orders, "order_id").dropDuplicates(["order_id", "order_item_id"])
             .groupBy("order_id", "customer_unique_id", *dimensions).agg(F.count(F.lit(1)).alias("lines")))
    in_order = Window.partitionBy("order_id").orderBy("product_category_name")
    parts = parts.withColumn("leads", (F.row_number().over(in_order) == 1).cast("int"))
    # An order has one city, month and person, but a row here for each of its categories. Only
    # the leading one counts where categories are added up, so that no distinct count of
    # orders is needed; persons become distinct as one more column of the groups.
    kept = [[d for i, d in enumerate(dimensions) if mask >> i & 1] for mask in range(8)]
    flags = {"all_cities": "customer_city", "all_categories": "product_category_name",
             "all_months": "purchase_month"}
    by_person = parts.groupingSets(
        [["customer_unique_id", *some] for some in kept], "customer_unique_id", *dimensions).agg(
        *[(F.grouping(d) == 1).alias(flag) for flag, d in flags.items()], F.sum("lines").alias("lines"),
        F.when(F.grouping("product_category_name") == 1, F.sum("leads"))
        .otherwise(F.count(F.lit(1))).alias("orders"))
    return by_person.groupBy(*dimensions, *flags).agg(
        F.sum("lines").alias("lines"), F.sum("orders").alias("orders"),
        F.count("customer_unique_id").alias("persons"))


# The same results in SQL (DuckDB), with the default parameters; the tests
# check each query against its statement.
ORDER_LINE_FACTS_SQL = """
SELECT l.product_id, l.order_id, p.customer_id, b.customer_city, l.order_item_id,
       l.seller_id, pr.product_category_name
FROM purchases p
JOIN buyers b ON p.customer_id = b.customer_id
JOIN order_lines l ON l.order_id = p.order_id
JOIN products pr ON pr.product_id = l.product_id
"""

SOLD_CATEGORIES_SQL = f"""
SELECT DISTINCT product_category_name FROM ({ORDER_LINE_FACTS_SQL}) f
"""

SOLD_CATEGORY_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS categories FROM ({SOLD_CATEGORIES_SQL}) s
"""

CITY_CATEGORY_DEMAND_SQL = f"""
SELECT customer_city, product_category_name,
       CAST(count(product_category_name) AS BIGINT) AS line_count
FROM ({ORDER_LINE_FACTS_SQL}) f
GROUP BY customer_city, product_category_name
"""

TOP_CITIES_FOR_CATEGORY_SQL = f"""
SELECT * FROM ({CITY_CATEGORY_DEMAND_SQL}) d
WHERE product_category_name = '{DEFAULT_CATEGORY}'
ORDER BY line_count DESC, customer_city ASC NULLS LAST
LIMIT {DEFAULT_K}
"""

CATEGORY_DEMAND_IN_CITY_SQL = f"""
SELECT * FROM ({CITY_CATEGORY_DEMAND_SQL}) d WHERE customer_city = '{DEFAULT_CITY}'
"""

TOP_CITIES_PER_CATEGORY_SQL = f"""
SELECT product_category_name, CAST(rank AS INTEGER) AS rank, customer_city, line_count FROM (
  SELECT *, row_number() OVER (PARTITION BY product_category_name
                               ORDER BY line_count DESC, customer_city ASC NULLS LAST) AS rank
  FROM ({CITY_CATEGORY_DEMAND_SQL}) d WHERE product_category_name IS NOT NULL) r
WHERE rank <= {DEFAULT_K}
"""

TOP_CATEGORIES_PER_CITY_SQL = f"""
SELECT customer_city, CAST(rank AS INTEGER) AS rank, product_category_name, line_count FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_city
                               ORDER BY line_count DESC, product_category_name ASC) AS rank
  FROM ({CITY_CATEGORY_DEMAND_SQL}) d WHERE product_category_name IS NOT NULL) r
WHERE rank <= {DEFAULT_K}
"""

MONTHLY_DEMAND_TOTALS_SQL = """
WITH facts AS (
  SELECT DISTINCT order_id, order_item_id, customer_city, product_category_name, customer_unique_id,
         CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month
  FROM purchases JOIN buyers USING (customer_id) JOIN order_lines USING (order_id)
  JOIN products USING (product_id))
SELECT customer_city, product_category_name, purchase_month,
       grouping(customer_city) = 1 AS all_cities, grouping(product_category_name) = 1 AS all_categories,
       grouping(purchase_month) = 1 AS all_months, count(*) AS lines,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS persons
FROM facts GROUP BY CUBE (customer_city, product_category_name, purchase_month)
HAVING count(*) > 0
"""
