"""Train and evaluate the category classifier, saving the model and its metrics.

Output folder layout (each entry written completely or not at all; the
folder must not exist yet):

* ``model/features`` - the fitted indexers and one-hot encoder (``PipelineModel``);
* ``model/classifier`` - the logistic regression model;
* ``training_loss_history``, ``confusion_counts``, ``per_label_metrics``,
  ``decode_test_labels``, ``row_counts`` (rows per split) and ``metrics`` -
  Parquet tables.

The scored training and test rows are persisted while the metrics are
computed from them and released afterwards.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.ml.classifier import fit_category_classifier, loss_history
from marketlens.ml.metrics import confusion, decoded_test_labels, holdout, per_label, weighted
from marketlens.plans.catalog import DEFAULT_MIN_PRODUCTS
from marketlens.session import fresh_folder
from marketlens.sources.tables import Source

METRICS_SCHEMA = "split string, metric string, value double"


def _metric_rows(df: DataFrame, split: str, names: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value"))
                      for n in names])
    return df.select(F.explode(pairs).alias("m")).select(
        F.lit(split).alias("split"), "m.metric", "m.value")


def category_classifier_job(spark: SparkSession, source: Source, out_dir: str | None = None,
                            min_products: int = DEFAULT_MIN_PRODUCTS,
                            min_share: float | None = None) -> DataFrame:
    """Fit, evaluate and save the classifier; return ``(split, metric, value)`` rows.

    ``out_dir`` defaults to a new folder under the shared checkpoint folder.
    Returns no rows when no category has ``min_products`` products (or
    ``min_share`` of the catalogue, when given).
    """
    out = (out_dir or fresh_folder(spark, "category_classifier")).rstrip("/")
    clf = fit_category_classifier(spark, source, min_products, min_share=min_share)
    if clf is None:
        empty = spark.createDataFrame([], METRICS_SCHEMA)
        empty.write.parquet(f"{out}/metrics")
        return spark.read.parquet(f"{out}/metrics")

    clf.feature_model.write().save(f"{out}/model/features")
    clf.model.write().save(f"{out}/model/classifier")
    loss_history(spark, clf).write.parquet(f"{out}/training_loss_history")

    scored_train = clf.score(clf.train).select("label", "prediction") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    scored_test = clf.score(clf.test).select("label", "prediction") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = confusion(scored_train)
        counts.write.parquet(f"{out}/confusion_counts")
        counts = spark.read.parquet(f"{out}/confusion_counts")
        labels = clf.label_index(spark)
        per_label(counts, labels).write.parquet(f"{out}/per_label_metrics")
        decoded_test_labels(spark, clf).write.parquet(f"{out}/decode_test_labels")
        (clf.encoded.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
         .write.parquet(f"{out}/row_counts"))
        train_rows = _metric_rows(weighted(counts, labels), "train",
                                  ["accuracy", "weighted_precision", "weighted_recall",
                                   "weighted_f1"])
        test_rows = _metric_rows(holdout(scored_test), "test",
                                 ["accuracy", "precision", "recall", "f1"])
        train_rows.unionByName(test_rows).write.parquet(f"{out}/metrics")
    finally:
        scored_train.unpersist()
        scored_test.unpersist()
    return spark.read.parquet(f"{out}/metrics")


DEFAULT_MIN_SHARE = 0.05


def category_classifier_by_share(spark: SparkSession, source: Source, out_dir: str | None = None,
                                 min_share: float = DEFAULT_MIN_SHARE) -> DataFrame:
    """The classifier job with classes holding at least ``min_share`` of all products.

    A fixed product count suits one catalogue size; a share picks the same
    leading categories at any size, so the job trains on small and large
    catalogues alike.
    """
    return category_classifier_job(spark, source, out_dir, min_share=min_share)
