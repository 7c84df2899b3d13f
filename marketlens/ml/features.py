"""Training data for the product-category classifier.

The seven product attributes are treated as *categories*, not numbers: each
distinct value of an attribute gets its own one-hot slot, most frequent value
first.  Vocabularies are fitted on all training examples (training and test
split alike), so test rows never hold an unseen value.

The split is keyed: a product goes to the training set when the first four
hex digits of ``md5('2018:' || product_id)`` sort below ``'e666'`` (about 90%),
so the assignment is the same across runs, partitionings and engines, and
repeated products land in the same set.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import keyed_split
from marketlens.operators import rank_globally, rank_within_groups
from marketlens.plans.catalog import (DEFAULT_MIN_PRODUCTS, TRAINING_PRODUCTS_SQL_TEMPLATE,
                                      category_training_set)
from marketlens.sources.tables import PRODUCT_ATTRIBUTES, Source

SPLIT_SEED = 2018
# The hex prefix below which a product goes to the training set: 0xe666 / 0x10000 = 0.9.
TRAIN_PREFIX_BOUND = "e666"


def split_column(product_id: Column, seed: int = SPLIT_SEED) -> Column:
    """``'train'`` or ``'test'`` from the MD5 digest of ``'<seed>:' || product_id``."""
    return keyed_split(product_id, seed, TRAIN_PREFIX_BOUND)


def train_test_split(df: DataFrame, weights: tuple[float, float] = (0.9, 0.1),
                     seed: int = SPLIT_SEED, key: str | None = None
                     ) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (train, test) of about ``weights`` shares.

    With ``key``, a row's side follows from the MD5 digest of
    ``'<seed>:' || key`` (stable across runs, partitionings and engines;
    the default weights give the ``'e666'`` bound).  Without, Spark's
    ``randomSplit``, whose result depends on the partitioning.
    """
    if key is None:
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    share = weights[0] / (weights[0] + weights[1])
    # "g" comes after every hexadecimal digit: with a full share all rows are for training.
    bound = format(int(share * 16 ** 4), "04x") if share < 1 else "g"
    side = keyed_split(F.col(key).cast("string"), seed, bound)
    return df.where(side == "train"), df.where(side == "test")


def training_examples(spark: SparkSession, source: Source,
                      min_products: int = DEFAULT_MIN_PRODUCTS,
                      min_share: float | None = None) -> DataFrame:
    """The classifier's examples with their ``product_id`` and ``split``."""
    rows = category_training_set(spark, source, min_products, keep_id=True, min_share=min_share)
    return rows.withColumn("split", split_column(F.col("product_id")))


def train_test_assignment(spark: SparkSession, source: Source,
                          min_products: int = DEFAULT_MIN_PRODUCTS) -> DataFrame:
    """``(product_id, split)`` for every training example."""
    return training_examples(spark, source, min_products).select("product_id", "split")


def _attribute_values(examples: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
                      for a in PRODUCT_ATTRIBUTES])
    return examples.select(F.explode(pairs).alias("p")).select("p.attribute", "p.value")


def feature_vocabularies(spark: SparkSession, source: Source,
                         min_products: int = DEFAULT_MIN_PRODUCTS) -> DataFrame:
    """Per attribute, each value's frequency and index (most frequent first, ties by text)."""
    values = _attribute_values(category_training_set(spark, source, min_products, keep_id=True))
    freq = values.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("frequency"))
    ranked = rank_within_groups(freq, ["attribute"],
                                [F.col("frequency").desc(), F.col("value").asc()], rank_col="r")
    return ranked.select("attribute", "value", "frequency",
                         (F.col("r") - 1).cast("int").alias("value_index"))


def category_label_index(spark: SparkSession, source: Source,
                         min_products: int = DEFAULT_MIN_PRODUCTS) -> DataFrame:
    """Class label per category: 0.0 for the most frequent, ties by name."""
    examples = category_training_set(spark, source, min_products, keep_id=True)
    counts = examples.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("products_in_training"))
    ranked = rank_globally(counts, [F.col("products_in_training").desc(),
                                    F.col("product_category_name").asc()], rank_col="r")
    return ranked.select("product_category_name", "products_in_training",
                         (F.col("r") - 1).cast("double").alias("label"))


def fit_feature_model(examples: DataFrame, keep_unseen: bool = False) -> PipelineModel:
    """Fit the indexers and one-hot encoder on ``examples``.

    One multi-column ``StringIndexer`` pass indexes the seven attributes and
    the category (``label``), each most frequent value first, ties by text.
    The returned model adds ``label`` and ``features`` (the concatenated
    one-hot blocks, in attribute order; a block of n values has width n-1,
    the last value encoding as all zeros).  An attribute with a single value
    contributes a block of width 0 and is left out of the encoder.

    With ``keep_unseen``, a value not seen while fitting is accepted: it gets
    index n and its own slot, so each block has width n+1 (every seen value
    keeps a slot too).  Use it to score products the vocabularies were not
    fitted on.
    """
    invalid = "keep" if keep_unseen else "error"
    indexed_cols = [f"{a}_index" for a in PRODUCT_ATTRIBUTES]
    indexer = StringIndexer(inputCols=[*PRODUCT_ATTRIBUTES, "product_category_name"],
                            outputCols=[*indexed_cols, "label"],
                            stringOrderType="frequencyDesc", handleInvalid=invalid).fit(examples)
    smallest = 1 if keep_unseen else 2
    kept = [c for c, labels in zip(indexed_cols, indexer.labelsArray) if len(labels) >= smallest]
    vector_cols = [f"{c}_vec" for c in kept]
    stages = [indexer]
    if kept:
        encoder = OneHotEncoder(inputCols=kept, outputCols=vector_cols, dropLast=True,
                                handleInvalid=invalid)
        stages.append(encoder.fit(indexer.transform(examples)))
    stages.append(VectorAssembler(inputCols=vector_cols, outputCol="features"))
    return PipelineModel(stages=stages)


def vocabulary_sizes(feature_model: PipelineModel) -> list[int]:
    """Number of values per attribute, in attribute order."""
    return [len(labels) for labels in feature_model.stages[0].labelsArray[:len(PRODUCT_ATTRIBUTES)]]


def class_labels(feature_model: PipelineModel) -> list[str]:
    """Category of class label 0, 1, ..."""
    return list(feature_model.stages[0].labelsArray[len(PRODUCT_ATTRIBUTES)])


def one_hot_positions(feature_model: PipelineModel) -> tuple[Column, int]:
    """Expression for the ascending positions holding 1.0, and the vector width.

    Computed from the per-attribute indices and the vocabulary sizes, so it
    needs no vector decoding: index i of an attribute with n values sets
    ``offset + i`` when ``i`` is below the block width (n-1, or n+1 when
    unseen values are kept and index n stands for them).
    """
    keep = feature_model.stages[0].getHandleInvalid() == "keep"
    offset = 0
    parts = []
    for attribute, n in zip(PRODUCT_ATTRIBUTES, vocabulary_sizes(feature_model)):
        width = n + 1 if keep else max(n - 1, 0)
        index = F.col(f"{attribute}_index").cast("int")
        parts.append(F.when(index < F.lit(width), index + F.lit(offset)))
        offset += width
    return F.filter(F.array(*parts), lambda p: p.isNotNull()), offset


def encode(feature_model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Apply ``feature_model``: adds ``label``, ``features``, ``positions``, ``feature_width``."""
    positions, width = one_hot_positions(feature_model)
    return (feature_model.transform(examples)
            .withColumn("positions", positions)
            .withColumn("feature_width", F.lit(width).cast("int")))


def encoded_training_set(spark: SparkSession, source: Source,
                         min_products: int = DEFAULT_MIN_PRODUCTS) -> DataFrame:
    """Each example's label and one-hot positions (``positions``, ``feature_width``)."""
    examples = training_examples(spark, source, min_products)
    if examples.isEmpty():
        return spark.createDataFrame(
            [], "product_id string, label double, positions array<int>, feature_width int")
    encoded = encode(fit_feature_model(examples), examples)
    return encoded.select("product_id", "label", "positions", "feature_width")


# The same results in SQL (DuckDB).  The templates take ``min_products``; the
# constants use the default threshold.  The tests check each query against them.
_VALUES = "\n  UNION ALL ".join(
    f"SELECT '{a}' AS attribute, CAST({a} AS VARCHAR) AS value FROM t" for a in PRODUCT_ATTRIBUTES)

FEATURE_VOCABULARIES_SQL_TEMPLATE = (
    "WITH t AS (" + TRAINING_PRODUCTS_SQL_TEMPLATE + "),\n"
    "v AS (" + _VALUES + ")\n"
    """SELECT attribute, value, CAST(count(*) AS BIGINT) AS frequency,
       CAST(row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, value ASC) - 1
            AS INTEGER) AS value_index
FROM v GROUP BY attribute, value
""")

CATEGORY_LABEL_INDEX_SQL_TEMPLATE = (
    "WITH t AS (" + TRAINING_PRODUCTS_SQL_TEMPLATE + ")\n"
    """SELECT product_category_name, CAST(count(*) AS BIGINT) AS products_in_training,
       CAST(row_number() OVER (ORDER BY count(*) DESC, product_category_name ASC) - 1
            AS DOUBLE) AS label
FROM t GROUP BY product_category_name
""")

TRAIN_TEST_ASSIGNMENT_SQL_TEMPLATE = (
    "SELECT product_id, CASE WHEN substr(md5('" + str(SPLIT_SEED) + ":' || product_id), 1, 4) < '"
    + TRAIN_PREFIX_BOUND + "' THEN 'train' ELSE 'test' END AS split\n"
    "FROM (" + TRAINING_PRODUCTS_SQL_TEMPLATE + ") t\n")

DECODE_TEST_LABELS_SQL_TEMPLATE = (
    "SELECT DISTINCT l.label, l.product_category_name\n"
    "FROM (" + CATEGORY_LABEL_INDEX_SQL_TEMPLATE + ") l\n"
    "JOIN (" + TRAINING_PRODUCTS_SQL_TEMPLATE + ") t USING (product_category_name)\n"
    "JOIN (" + TRAIN_TEST_ASSIGNMENT_SQL_TEMPLATE + ") s USING (product_id)\n"
    "WHERE s.split = 'test'\n")

_CELLS = "\n  UNION ALL ".join(
    f"SELECT product_id, '{a}' AS attribute, CAST({a} AS VARCHAR) AS value FROM t"
    for a in PRODUCT_ATTRIBUTES)
_ORDER = ", ".join(f"('{a}', {k})" for k, a in enumerate(PRODUCT_ATTRIBUTES))

ENCODED_TRAINING_SET_SQL_TEMPLATE = (
    "WITH t AS (" + TRAINING_PRODUCTS_SQL_TEMPLATE + "),\n"
    "v AS (" + FEATURE_VOCABULARIES_SQL_TEMPLATE + "),\n"
    "l AS (" + CATEGORY_LABEL_INDEX_SQL_TEMPLATE + "),\n"
    "o AS (SELECT * FROM (VALUES " + _ORDER + ") AS a(attribute, k)),\n"
    """b AS (SELECT o.attribute, o.k, count(*) - 1 AS width FROM o JOIN v USING (attribute)
       GROUP BY o.attribute, o.k),
blocks AS (SELECT attribute, width,
       coalesce(sum(width) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS off
       FROM b),
cells AS (""" + _CELLS + """),
p AS (SELECT c.product_id, CAST(blocks.off + v.value_index AS INTEGER) AS position
      FROM cells c JOIN v USING (attribute, value) JOIN blocks USING (attribute)
      WHERE v.value_index < blocks.width),
ps AS (SELECT product_id, list(position ORDER BY position) AS positions FROM p GROUP BY product_id)
SELECT t.product_id, l.label, coalesce(ps.positions, []::INTEGER[]) AS positions,
       (SELECT CAST(sum(width) AS INTEGER) FROM blocks) AS feature_width
FROM t JOIN l USING (product_category_name) LEFT JOIN ps USING (product_id)
""")

FEATURE_VOCABULARIES_SQL = FEATURE_VOCABULARIES_SQL_TEMPLATE.format(
    min_products=DEFAULT_MIN_PRODUCTS)
CATEGORY_LABEL_INDEX_SQL = CATEGORY_LABEL_INDEX_SQL_TEMPLATE.format(
    min_products=DEFAULT_MIN_PRODUCTS)
TRAIN_TEST_ASSIGNMENT_SQL = TRAIN_TEST_ASSIGNMENT_SQL_TEMPLATE.format(
    min_products=DEFAULT_MIN_PRODUCTS)
DECODE_TEST_LABELS_SQL = DECODE_TEST_LABELS_SQL_TEMPLATE.format(
    min_products=DEFAULT_MIN_PRODUCTS)
ENCODED_TRAINING_SET_SQL = ENCODED_TRAINING_SET_SQL_TEMPLATE.format(
    min_products=DEFAULT_MIN_PRODUCTS)
