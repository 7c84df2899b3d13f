"""Quality of the category classifier.

All metrics are computed from the confusion counts, a DataFrame with one row
per (true label, predicted label) pair that occurs, so scoring stays
distributed and only at most classes x classes rows are aggregated further.

* per class: precision = TP/(TP+FP), recall = TPR = TP/(TP+FN),
  F1 = 2PR/(P+R), FPR = FP/(N-support); a ratio with a zero denominator is 0,
  so a class that is never predicted scores 0;
* weighted: the per-class ratios averaged with weights support/N, so the
  weighted recall equals the accuracy;
* hold-out: accuracy, and micro-averaged precision, recall and F1, which for
  single-label classification all equal the accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import safe_ratio
from marketlens.ml.classifier import CategoryClassifier, fit_category_classifier
from marketlens.ml.features import category_label_index, training_examples
from marketlens.plans.catalog import DEFAULT_MIN_PRODUCTS
from marketlens.sources.tables import Source

CONFUSION_SCHEMA = "label double, prediction double, rows bigint"
PER_LABEL_SCHEMA = ("label double, support bigint, precision_pct double, recall_pct double, "
                    "f1_pct double, fpr_pct double")
WEIGHTED_SCHEMA = ("accuracy double, weighted_precision double, weighted_recall double, "
                   "weighted_f1 double")
HOLDOUT_SCHEMA = "accuracy double, precision double, recall double, f1 double"


def confusion(scored: DataFrame) -> DataFrame:
    """``(label, prediction, rows)`` over scored rows."""
    return scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def label_ratios(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Per class ``support``, ``precision``, ``recall``, ``f1``, ``fpr`` as fractions.

    ``counts`` are confusion counts; ``labels`` holds every class's ``label``.
    """
    total = counts.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("double")).scalar()
    support = counts.groupBy("label").agg(F.sum("rows").alias("support"))
    predicted = (counts.groupBy(F.col("prediction").alias("label"))
                 .agg(F.sum("rows").alias("predicted")))
    hits = (counts.where(F.col("label") == F.col("prediction"))
            .groupBy("label").agg(F.sum("rows").alias("tp")))
    per = (labels.select("label").join(support, "label", "left")
           .join(predicted, "label", "left").join(hits, "label", "left")
           .fillna(0, ["support", "predicted", "tp"]))
    precision = safe_ratio(F.col("tp"), F.col("predicted"))
    recall = safe_ratio(F.col("tp"), F.col("support"))
    per = per.withColumn("precision", precision).withColumn("recall", recall)
    return per.select(
        "label", F.col("support").cast("bigint").alias("support"), "precision", "recall",
        safe_ratio(2 * F.col("precision") * F.col("recall"),
                   F.col("precision") + F.col("recall")).alias("f1"),
        safe_ratio(F.col("predicted") - F.col("tp"), total - F.col("support")).alias("fpr"),
        F.lit(total).alias("total"))


def per_label(counts: DataFrame, labels: DataFrame) -> DataFrame:
    r = label_ratios(counts, labels)
    return r.select("label", "support",
                    (F.col("precision") * 100).alias("precision_pct"),
                    (F.col("recall") * 100).alias("recall_pct"),
                    (F.col("f1") * 100).alias("f1_pct"),
                    (F.col("fpr") * 100).alias("fpr_pct"))


def weighted(counts: DataFrame, labels: DataFrame) -> DataFrame:
    r = label_ratios(counts, labels)
    accuracy = counts.agg(
        safe_ratio(F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows"))),
                   F.sum("rows"))).scalar()

    def support_weighted(col: str):
        return safe_ratio(F.sum(F.col("support") * F.col(col)), F.first("total"))

    return r.agg(
        F.coalesce(accuracy, F.lit(0.0)).alias("accuracy"),
        support_weighted("precision").alias("weighted_precision"),
        support_weighted("recall").alias("weighted_recall"),
        support_weighted("f1").alias("weighted_f1"))


def holdout(scored: DataFrame) -> DataFrame:
    hit = (F.col("label") == F.col("prediction")).cast("double")
    return (scored.agg(F.avg(hit).alias("accuracy"))
            .where(F.col("accuracy").isNotNull())
            .select("accuracy", F.col("accuracy").alias("precision"),
                    F.col("accuracy").alias("recall"), F.col("accuracy").alias("f1")))


def decoded_test_labels(spark: SparkSession, clf: CategoryClassifier) -> DataFrame:
    """Distinct labels of the test rows, decoded to category names by the fitted vocabulary."""
    labels = clf.test.select("label").distinct()
    return clf.decoder("label", "product_category_name").transform(labels)


def confusion_counts(spark: SparkSession, source: Source,
                     min_products: int = DEFAULT_MIN_PRODUCTS) -> DataFrame:
    """Counts of (true, predicted) label pairs on the training rows."""
    clf = fit_category_classifier(spark, source, min_products)
    if clf is None:
        return spark.createDataFrame([], CONFUSION_SCHEMA)
    return confusion(clf.score(clf.train))


def per_label_metrics(spark: SparkSession, source: Source,
                      min_products: int = DEFAULT_MIN_PRODUCTS) -> DataFrame:
    """Per-class precision, recall, F1 and FPR on the training rows, in percent."""
    clf = fit_category_classifier(spark, source, min_products)
    if clf is None:
        return spark.createDataFrame([], PER_LABEL_SCHEMA)
    return per_label(confusion(clf.score(clf.train)), clf.label_index(spark))


def weighted_metrics(spark: SparkSession, source: Source,
                     min_products: int = DEFAULT_MIN_PRODUCTS) -> DataFrame:
    """Training accuracy and support-weighted precision, recall and F1."""
    clf = fit_category_classifier(spark, source, min_products)
    if clf is None:
        return spark.createDataFrame([], WEIGHTED_SCHEMA)
    return weighted(confusion(clf.score(clf.train)), clf.label_index(spark))


def holdout_metrics(spark: SparkSession, source: Source,
                    min_products: int = DEFAULT_MIN_PRODUCTS) -> DataFrame:
    """Test accuracy and micro-averaged precision, recall and F1."""
    clf = fit_category_classifier(spark, source, min_products)
    if clf is None:
        return spark.createDataFrame([], HOLDOUT_SCHEMA)
    return holdout(clf.score(clf.test))


def decode_test_labels(spark: SparkSession, source: Source,
                       min_products: int = DEFAULT_MIN_PRODUCTS) -> DataFrame:
    """The labels present among test rows with their category names.

    Labels depend on the examples alone, so no classifier is fitted.
    """
    tested = (training_examples(spark, source, min_products).where(F.col("split") == "test")
              .select("product_category_name").distinct())
    return (category_label_index(spark, source, min_products)
            .join(tested, "product_category_name", "left_semi")
            .select("label", "product_category_name"))
