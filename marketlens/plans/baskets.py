"""What persons buy together: the categories in one person's purchases, over all
their accounts and orders.

Plan notes: order lines shrink to distinct (order, category) pairs before
they meet orders and buyers.  Frequent sets come from parallel frequent-pattern
growth, which never lists the subsets of a basket: each task grows the patterns that
end in its own categories from compressed prefix trees.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import Source, marketplace

DEFAULT_MIN_SHARE = 0.001


def category_baskets(spark: SparkSession, source: Source) -> DataFrame:
    """``(customer_unique_id, categories)``: the distinct non-null categories of each person.

    Persons are non-null ``customer_unique_id`` values; those without a
    category have no row.
    """
    m = marketplace(spark, source)
    products = m.products.select("product_id", "product_category_name").dropna()
    sold = (m.order_lines.select("order_id", "product_id").join(products, "product_id")
            .select("order_id", "product_category_name").distinct())
    persons = m.buyers.select("customer_id", "customer_unique_id").dropna()
    orders = m.purchases.select("order_id", "customer_id").join(persons, "customer_id")
    return (sold.join(orders, "order_id").groupBy("customer_unique_id")
            .agg(F.collect_set("product_category_name").alias("categories")))


def frequent_sets(baskets: DataFrame, min_share: float, least: int = 2) -> DataFrame:
    """Sets of two and more categories that many baskets hold, with their lift.

    ``categories`` is in code point order; ``persons`` counts the baskets that
    hold the whole set, at least ``min_share`` of all and at least ``least``;
    ``lift`` is their share divided by the share to expect if categories were
    bought independently.
    """
    # The baskets are read three times: counted, and twice by the fit.
    baskets = baskets.select(F.col("categories").alias("items")).checkpoint()
    total = baskets.count()
    needed = max(least, ceil(Fraction(str(min_share)) * total))
    # The fit rounds share times total up; half a basket less rules out rounding errors.
    fit = FPGrowth(minSupport=min(1.0, (needed - 0.5) / max(total, 1)), minConfidence=1.0).fit(baskets)
    found = fit.freqItemsets.where(F.col("freq") >= needed).checkpoint()
    single = found.where(F.size("items") == 1).select(
        F.col("items")[0].alias("item"), (F.col("freq") / F.lit(total)).alias("share"))
    sets = found.where(F.size("items") > 1).select(
        F.array_sort("items").alias("categories"), F.col("freq").alias("persons"))
    return (sets.withColumn("item", F.explode("categories")).join(single, "item")
            .groupBy("categories", "persons").agg(F.product("share").alias("expected"))
            .select("categories", "persons", (F.col("persons") / F.lit(total) / F.col("expected")).alias("lift")))


def categories_bought_together(spark: SparkSession, source: Source,
                               min_share: float = DEFAULT_MIN_SHARE) -> DataFrame:
    """Category sets that at least ``min_share`` of all persons, and two persons, have bought."""
    return frequent_sets(category_baskets(spark, source), min_share)
