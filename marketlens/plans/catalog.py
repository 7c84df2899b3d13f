"""Catalogue sizes and the classifier's training examples.

The category classifier learns only categories with at least
``min_products`` products.  The threshold is applied to the catalogue as it
is, before incomplete products are dropped, so a class can end up with fewer
complete examples than the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import PRODUCT_ATTRIBUTES, Source, marketplace

DEFAULT_MIN_PRODUCTS = 2000


def category_product_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Products per category; a null category is its own group."""
    m = marketplace(spark, source)
    return (m.products.groupBy("product_category_name")
            .agg(F.count("product_id").alias("products_count")))


def frequent_categories(spark: SparkSession, source: Source,
                        min_products: int = DEFAULT_MIN_PRODUCTS,
                        min_share: float | None = None) -> DataFrame:
    """Categories with at least ``min_products`` products (inclusive).

    With ``min_share``, the threshold is instead that share of all products,
    so the same classes qualify whatever the size of the catalogue.
    """
    counts = category_product_counts(spark, source)
    if min_share is None:
        return counts.where(F.col("products_count") >= F.lit(min_products))
    total = counts.agg(F.sum("products_count")).scalar()
    return counts.where(F.col("products_count") >= F.lit(min_share) * total)


def category_training_set(spark: SparkSession, source: Source,
                          min_products: int = DEFAULT_MIN_PRODUCTS,
                          keep_id: bool = False, min_share: float | None = None) -> DataFrame:
    """Complete products of the frequent categories: category and seven attributes.

    A product with a null category or attribute is dropped; duplicate rows
    stay.  ``keep_id`` adds ``product_id`` as the first column.  ``min_share``
    chooses the classes by share of the catalogue (see :func:`frequent_categories`).
    """
    m = marketplace(spark, source)
    classes = frequent_categories(spark, m, min_products, min_share).select(
        "product_category_name")
    cols = (["product_id"] if keep_id else []) + ["product_category_name", *PRODUCT_ATTRIBUTES]
    complete = m.products.dropna(how="any", subset=["product_category_name", *PRODUCT_ATTRIBUTES])
    return complete.join(classes, "product_category_name", "left_semi").select(*cols)


# The same results in SQL (DuckDB), with the default threshold (the template
# takes ``min_products``); the tests check each query against its statement.
CATEGORY_PRODUCT_COUNTS_SQL = """
SELECT product_category_name, CAST(count(product_id) AS BIGINT) AS products_count
FROM products GROUP BY product_category_name
"""

FREQUENT_CATEGORIES_SQL = f"""
SELECT * FROM ({CATEGORY_PRODUCT_COUNTS_SQL}) c WHERE products_count >= {DEFAULT_MIN_PRODUCTS}
"""

TRAINING_PRODUCTS_SQL_TEMPLATE = """
SELECT p.product_id, p.product_category_name, p.product_name_lenght, p.product_description_lenght,
       p.product_photos_qty, p.product_weight_g, p.product_length_cm, p.product_height_cm,
       p.product_width_cm
FROM products p
WHERE p.product_category_name IN (
        SELECT product_category_name FROM products GROUP BY product_category_name
        HAVING count(product_id) >= {min_products} AND product_category_name IS NOT NULL)
  AND p.product_name_lenght IS NOT NULL AND p.product_description_lenght IS NOT NULL
  AND p.product_photos_qty IS NOT NULL AND p.product_weight_g IS NOT NULL
  AND p.product_length_cm IS NOT NULL AND p.product_height_cm IS NOT NULL
  AND p.product_width_cm IS NOT NULL
"""

CATEGORY_TRAINING_SET_SQL = f"""
SELECT * EXCLUDE (product_id)
FROM ({TRAINING_PRODUCTS_SQL_TEMPLATE.format(min_products=DEFAULT_MIN_PRODUCTS)}) t
"""
