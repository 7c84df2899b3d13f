"""The product-category classifier: multinomial logistic regression.

Fitted on the keyed training split with L2 penalty 0.1, at most 60
iterations, standardised features, an intercept and tolerance 1e-6.  The
fit runs distributed (L-BFGS with tree aggregation of gradients); only the
coefficients, the vocabularies and the per-iteration loss live on the Spark
driver, all of which are bounded by the number of classes and attribute
values, not by the number of products.

When no category reaches ``min_products`` there is nothing to learn: every
query then returns an empty result with its usual columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.ml.features import class_labels, encode, fit_feature_model, training_examples
from marketlens.plans.catalog import DEFAULT_MIN_PRODUCTS
from marketlens.sources.tables import Source

MAX_ITER = 60
REG_PARAM = 0.1
TOLERANCE = 1e-6


@dataclass
class CategoryClassifier:
    """A fitted feature model and classifier with the data they were fitted on."""

    feature_model: PipelineModel
    model: LogisticRegressionModel
    encoded: DataFrame          # every example: product_id, category, split, label, features, ...
    labels: list[str]           # category of label 0, 1, ...

    @property
    def train(self) -> DataFrame:
        return self.encoded.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.encoded.where(F.col("split") == "test")

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``rawPrediction``, ``probability`` and ``prediction`` to encoded rows."""
        return self.model.transform(rows)

    def decoder(self, input_col: str, output_col: str) -> IndexToString:
        """Maps a class index column back to category names."""
        return IndexToString(inputCol=input_col, outputCol=output_col, labels=self.labels)

    def label_index(self, spark: SparkSession) -> DataFrame:
        """``(label, product_category_name)`` of every class, from the fitted indexer."""
        return spark.createDataFrame(
            [(float(i), name) for i, name in enumerate(self.labels)],
            "label double, product_category_name string")


def fit_category_classifier(spark: SparkSession, source: Source,
                            min_products: int = DEFAULT_MIN_PRODUCTS,
                            max_iter: int = MAX_ITER, reg_param: float = REG_PARAM,
                            min_share: float | None = None,
                            vocabulary_from: str = "all") -> CategoryClassifier | None:
    """Fit the feature model and the classifier on the training split.

    ``vocabulary_from="all"`` fits the vocabularies on every example, test
    rows included, so no example holds an unseen value.  ``"train"`` fits
    them on the training rows only and gives unseen values a slot of their
    own, so the model can score products it has never seen; the vector width
    then differs.  Returns None when there are no examples.
    """
    # Materialised once: the indexers, the encoder and the fit each read it.
    examples = training_examples(spark, source, min_products, min_share).checkpoint()
    if examples.isEmpty():
        return None
    if vocabulary_from not in ("all", "train"):
        raise ValueError("vocabulary_from must be 'all' or 'train'")
    if vocabulary_from == "train":
        feature_model = fit_feature_model(examples.where(F.col("split") == "train"),
                                          keep_unseen=True)
    else:
        feature_model = fit_feature_model(examples)
    encoded = encode(feature_model, examples)
    # In every iteration each partition shuffles a gradient of classes x features, however few rows
    # it has: one partition per core keeps all cores busy with the least of them.
    train = (encoded.where(F.col("split") == "train").select("label", "features")
             .coalesce(spark.sparkContext.defaultParallelism)
             .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        lr = LogisticRegression(maxIter=max_iter, regParam=reg_param, tol=TOLERANCE,
                                family="multinomial", standardization=True, fitIntercept=True)
        model = lr.fit(train)
    finally:
        train.unpersist()
    labels = class_labels(feature_model)
    return CategoryClassifier(feature_model, model, encoded, labels)


PREDICTIONS_SCHEMA = "product_id string, label double, prediction double, probability array<double>"


def predictions(clf: CategoryClassifier, rows: DataFrame) -> DataFrame:
    """``(product_id, label, prediction, probability)`` for encoded ``rows``."""
    return clf.score(rows).select(
        "product_id", "label", "prediction", vector_to_array("probability").alias("probability"))


def category_predictions(spark: SparkSession, source: Source,
                         min_products: int = DEFAULT_MIN_PRODUCTS) -> DataFrame:
    """Predicted label and class probabilities of every held-out product."""
    clf = fit_category_classifier(spark, source, min_products)
    if clf is None:
        return spark.createDataFrame([], PREDICTIONS_SCHEMA)
    return predictions(clf, clf.test)


def category_classifier_fit(spark: SparkSession, source: Source,
                            min_products: int = DEFAULT_MIN_PRODUCTS) -> DataFrame:
    """Fit the classifier and describe the fit: classes, width, iterations, final loss."""
    schema = ("classes int, feature_width int, iterations int, "
              "initial_objective double, final_objective double")
    clf = fit_category_classifier(spark, source, min_products)
    if clf is None:
        return spark.createDataFrame([], schema)
    history = clf.model.summary.objectiveHistory
    return spark.createDataFrame(
        [(len(clf.labels), clf.model.numFeatures, clf.model.summary.totalIterations,
          float(history[0]), float(history[-1]))], schema)


LOSS_SCHEMA = "iteration int, objective double"


def loss_history(spark: SparkSession, clf: CategoryClassifier) -> DataFrame:
    """``(iteration, objective)``; iteration 0 is the state before the first step."""
    history = clf.model.summary.objectiveHistory
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], LOSS_SCHEMA)


def training_loss_history(spark: SparkSession, source: Source,
                          min_products: int = DEFAULT_MIN_PRODUCTS) -> DataFrame:
    """Penalised training loss per solver iteration."""
    clf = fit_category_classifier(spark, source, min_products)
    if clf is None:
        return spark.createDataFrame([], LOSS_SCHEMA)
    return loss_history(spark, clf)


SCORED_SCHEMA = ("product_id string, label double, prediction double, "
                 "predicted_category string, matches boolean")


def scored_catalog(spark: SparkSession, clf: CategoryClassifier) -> DataFrame:
    """Every example with its prediction, the predicted category and whether it matches."""
    scored = clf.score(clf.encoded).select("product_id", "label", "prediction")
    named = clf.decoder("prediction", "predicted_category").transform(scored)
    return named.select("product_id", "label", "prediction", "predicted_category",
                        (F.col("prediction") == F.col("label")).alias("matches"))


def score_products(spark: SparkSession, clf: CategoryClassifier, products: DataFrame) -> DataFrame:
    """Predicted category of any complete products (e.g. new catalogue items).

    ``products`` needs ``product_id`` and the seven attributes; a model
    fitted with ``vocabulary_from="train"`` accepts attribute values it has
    never seen.  The category column, when absent, is filled with the first
    class only to satisfy the fitted indexer; its label is dropped.
    """
    rows = products
    if "product_category_name" not in rows.columns:
        rows = rows.withColumn("product_category_name", F.lit(clf.labels[0]))
    scored = clf.score(clf.feature_model.transform(rows))
    named = clf.decoder("prediction", "predicted_category").transform(scored)
    return named.select("product_id", "prediction", "predicted_category",
                        vector_to_array("probability").alias("probability"))


def score_catalog_products(spark: SparkSession, source: Source,
                           min_products: int = DEFAULT_MIN_PRODUCTS) -> DataFrame:
    """Predicted category of every complete product of the frequent categories."""
    clf = fit_category_classifier(spark, source, min_products)
    if clf is None:
        return spark.createDataFrame([], SCORED_SCHEMA)
    return scored_catalog(spark, clf)
