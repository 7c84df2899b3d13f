"""Suggests a category for products that have none, learned from the others.

Products without a category mostly lack their name length, description length
and photo count as well, so a random forest learns from weight and size alone.
Sizes not known are taken as the median. A product of which nothing is known
gets the most frequent category, with that category's share as probability.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.ml.features import train_test_split
from marketlens.session import fresh_folder
from marketlens.sources.tables import Source, marketplace

MEASURES = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")
TREES = 20
DEPTH = 8
BINS = 64


def fit_category_forest(examples: DataFrame, seed: int = 2018) -> PipelineModel | None:
    """A forest from ``MEASURES`` to ``suggested_category``; None for fewer than two categories.

    The pipeline holds the medians and the category names, so it can be saved
    and applied to new products as it is.
    """
    indexer = StringIndexer(inputCol="product_category_name", outputCol="label").fit(examples)
    if len(indexer.labels) < 2:
        return None
    medians = examples.agg(*[F.percentile_approx(c, 0.5).alias(c) for c in MEASURES]).first()
    known = [f"double(coalesce({c}, {medians[c] or 0})) AS {c}_known" for c in MEASURES]
    weight, *sides = (f"{c}_known" for c in MEASURES)
    volume = " * ".join(sides)
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(known)} FROM __THIS__"),
        SQLTransformer(statement=f"SELECT *, {volume} AS volume, {weight} / greatest({volume}, 1) AS density, "
                                 f"greatest({', '.join(sides)}) AS longest FROM __THIS__"),
        VectorAssembler(inputCols=[weight, *sides, "volume", "density", "longest"], outputCol="features"),
        RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, maxBins=BINS, seed=seed),
        IndexToString(inputCol="prediction", outputCol="suggested_category", labels=indexer.labels)]
    return Pipeline(stages=stages).fit(indexer.transform(examples))


def suggest_categories(model: PipelineModel | None, examples: DataFrame, products: DataFrame) -> DataFrame:
    """``(product_id, suggested_category, probability)`` for every row of ``products``.

    ``examples`` are the products that ``model`` was fitted on; without any there are no rows.
    """
    counts = examples.groupBy("product_category_name").count()
    usual = counts.orderBy(F.desc("count"), "product_category_name").first()
    if usual is None:
        return products.select("product_id", F.lit("").alias("suggested_category"),
                               F.lit(0.0).alias("probability")).limit(0)
    share = usual["count"] / counts.agg(F.sum("count")).first()[0]
    most_frequent = (F.lit(usual["product_category_name"]), F.lit(share))
    if model is None:
        return products.select("product_id", most_frequent[0].alias("suggested_category"),
                               most_frequent[1].alias("probability"))
    known = F.coalesce(*MEASURES).isNotNull()
    return model.transform(products.select("product_id", *MEASURES)).select(
        "product_id",
        F.when(known, F.col("suggested_category")).otherwise(most_frequent[0]).alias("suggested_category"),
        F.when(known, F.array_max(vector_to_array("probability"))).otherwise(most_frequent[1]).alias("probability"))


def category_accuracy(examples: DataFrame) -> DataFrame:
    """How often products kept out of a fit get their own category back.

    Returns ``product_category_name``, ``products``, ``hits`` and ``accuracy``. A tenth of
    the examples, chosen by id, is kept out of a model fitted for this measurement alone.
    """
    train, test = train_test_split(examples, key="product_id")
    model = None if train.isEmpty() else fit_category_forest(train)
    hit = F.col("suggested_category") == F.col("product_category_name")
    return (suggest_categories(model, train, test).join(test, "product_id")
            .groupBy("product_category_name")
            .agg(F.count(F.lit(1)).alias("products"), F.count_if(hit).alias("hits"))
            .withColumn("accuracy", F.col("hits") / F.col("products")))


def missing_category_suggestions(spark: SparkSession, source: Source, out_dir: str | None = None) -> DataFrame:
    """The likeliest category of every product that has none: product_id, suggested_category, probability.

    Under ``out_dir`` (default: a new shared folder) are saved: ``model``, the fitted
    pipeline, if there are two categories or more; ``accuracy`` of each category on
    products kept out of a fit; and ``suggestions``, the result.
    """
    out = (out_dir or fresh_folder(spark, "missing_category_suggestions")).rstrip("/")
    products = marketplace(spark, source).products.select("product_id", "product_category_name", *MEASURES)
    examples = products.where("product_category_name is not null").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        category_accuracy(examples).write.parquet(f"{out}/accuracy")
        model = None if examples.isEmpty() else fit_category_forest(examples)
        if model:
            model.write().save(f"{out}/model")
        (suggest_categories(model, examples, products.where("product_category_name is null"))
         .write.parquet(f"{out}/suggestions"))
    finally:
        examples.unpersist()
    return spark.read.parquet(f"{out}/suggestions")
