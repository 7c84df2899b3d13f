"""Category suggestions for products without one: held-out accuracy and odd catalogues."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from marketlens.ml.missing_categories import MEASURES, missing_category_suggestions
from marketlens.sources.tables import Marketplace, marketplace
from table_folders import data_dir

PRODUCT = "product_id string, product_category_name string, " + ", ".join(f"{c} long" for c in MEASURES)


def catalogue_of(spark, products):
    return Marketplace(spark, frames={"products": products})


def test_hidden_categories_come_back(spark, scratch):
    products = marketplace(spark, data_dir("sf0.01")).products
    hidden = (F.col("product_category_name").isNotNull()) & (F.crc32("product_id") % 10 == 3)
    blanked = products.select("product_id", F.when(~hidden, F.col("product_category_name")).alias(
        "product_category_name"), *MEASURES)
    found = missing_category_suggestions(spark, catalogue_of(spark, blanked), f"{scratch}/out")
    true = products.where(hidden).select("product_id", "product_category_name")
    rows = found.join(true, "product_id").collect()
    names = [r.product_category_name for r in rows]
    hits = sum(r.suggested_category == r.product_category_name for r in rows)
    assert len(rows) == true.count() >= 100
    assert hits >= 2 * max(map(names.count, set(names)))
    assert found.count() == blanked.where("product_category_name is null").count()
    assert all(0 < r.probability <= 1 for r in found.collect())
    accuracy = spark.read.parquet(f"{scratch}/out/accuracy").agg(F.sum("hits") / F.sum("products")).first()[0]
    assert accuracy == pytest.approx(hits / len(rows), abs=0.15)
    saved = PipelineModel.load(f"{scratch}/out/model").transform(blanked.where("product_category_name is null"))
    assert saved.count() == found.count()


def test_odd_catalogues(spark, scratch):
    nothing = (None,) * len(MEASURES)
    heavy, light = (9000, 50, 50, 50), (10, 5, None, 5)
    cases = {
        "empty": ([], {}),
        "no category at all": ([("a", None, *heavy)], {}),
        "one category": ([("a", "toys", *heavy), ("b", None, *nothing)], {"b": "toys"}),
        "nothing known": ([(f"a{i}", "toys", *heavy) for i in range(30)] + [(f"b{i}", "art", *light) for i in range(20)]
                          + [("c", None, *nothing), ("d", None, *light), ("e", None, *heavy)],
                          {"c": "toys", "d": "art", "e": "toys"}),
        "no sizes": ([("a", "toys", *nothing), ("b", "toys", *nothing), ("c", "art", *nothing), ("d", None, *heavy)],
                     {"d": "toys"}),
    }
    for name, (rows, expected) in cases.items():
        catalogue = catalogue_of(spark, spark.createDataFrame(rows, PRODUCT))
        found = missing_category_suggestions(spark, catalogue, f"{scratch}/{name}".replace(" ", "_")).collect()
        assert {r.product_id: r.suggested_category for r in found} == expected, name
