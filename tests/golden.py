"""A tiny hand-checked marketplace with the awkward cases the reports must handle.

All rows are made up for the tests.  It has a repeat buyer in two cities
(u1), a null city (c5, s4), a null person (c7), a buyer with no order (c6),
an order with no buyer (o8), a paid order with no lines (o7), two payments on
three lines (o1), a duplicated review (r2), a null score (r5), an unsold
category (books) and a seller city that differs only by case (s5).
"""

from pyspark.sql import SparkSession

from marketlens.sources.tables import Marketplace

ATTRS = ("product_name_lenght bigint, product_description_lenght bigint, product_photos_qty bigint, "
         "product_weight_g bigint, product_length_cm bigint, product_height_cm bigint, "
         "product_width_cm bigint")


def golden(spark: SparkSession) -> Marketplace:
    buyers = spark.createDataFrame(
        [("c1", "u1", "alpha"), ("c2", "u1", "alpha"), ("c3", "u1", "beta"), ("c4", "u2", "beta"),
         ("c5", "u3", None), ("c6", "u4", "gamma"), ("c7", None, "alpha")],
        "customer_id string, customer_unique_id string, customer_city string")
    purchases = spark.createDataFrame(
        [("o1", "c1"), ("o2", "c2"), ("o3", "c3"), ("o4", "c4"), ("o5", "c5"), ("o7", "c7"),
         ("o8", "c9")], "order_id string, customer_id string")
    lines = spark.createDataFrame(
        [("o1", 1, "p1", "s1"), ("o1", 2, "p1", "s1"), ("o1", 3, "p2", "s2"), ("o2", 1, "p3", "s1"),
         ("o3", 1, "p4", "s5"), ("o4", 1, "p5", "s2"), ("o4", 2, "p1", "s3"), ("o5", 1, "p1", "s4"),
         ("o8", 1, "p7", "s1")],
        "order_id string, order_item_id int, product_id string, seller_id string")
    payments = spark.createDataFrame(
        [("o1", 1, "card"), ("o1", 2, "voucher"), ("o2", 1, "card"), ("o3", 1, "slip"),
         ("o4", 1, "card"), ("o7", 1, "slip")],
        "order_id string, payment_sequential int, payment_type string")
    reviews = spark.createDataFrame(
        [("r1", "o1", 5), ("r2", "o2", 4), ("r2", "o2", 4), ("r3", "o3", 5), ("r4", "o4", 1),
         ("r5", "o5", None)], "review_id string, order_id string, review_score int")
    products = spark.createDataFrame(
        [(p, c, 1, 1, 1, w, 1, 1, 1) for p, c, w in
         [("p1", "bed", 100), ("p2", "bed", None), ("p3", "toys", 200), ("p4", "garden", 300),
          ("p5", None, 100), ("p6", "books", 100), ("p7", "tools", 400), ("p8", None, 200)]],
        f"product_id string, product_category_name string, {ATTRS}")
    merchants = spark.createDataFrame(
        [("s1", "alpha"), ("s2", "alpha"), ("s3", "beta"), ("s4", None), ("s5", "Alpha")],
        "seller_id string, seller_city string")
    return Marketplace(spark, frames={
        "buyers": buyers, "purchases": purchases, "order_lines": lines, "payments": payments,
        "reviews": reviews, "products": products, "merchants": merchants})
