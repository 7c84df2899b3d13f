"""The category classifier on the sf0.01 catalogue with a small class threshold.

No category reaches the default 2,000 products at this size, so the tests use
``min_products=40`` (seven classes).  Each piece is checked against an
independent computation: pandas for vocabularies, labels and the split,
Spark's fitted indexers and vectors for the encoding, and Spark's own
training summary for the metrics.
"""

import hashlib

import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from table_folders import data_dir
from oracle import assert_same_rows
from marketlens.ml import classifier, features, job, metrics
from marketlens.plans.catalog import category_training_set
from marketlens.sources.tables import PRODUCT_ATTRIBUTES, Marketplace

MIN = 40


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def examples(spark, folder):
    return category_training_set(spark, folder, MIN, keep_id=True).toPandas()


@pytest.fixture(scope="module")
def clf(spark, folder):
    return classifier.fit_category_classifier(spark, folder, MIN)


def _ranked(counts: pd.Series) -> list:
    items = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    return [k for k, _ in items]


def test_vocabularies_match_brute_force(spark, folder, examples):
    got = features.feature_vocabularies(spark, folder, MIN).toPandas()
    for attribute in PRODUCT_ATTRIBUTES:
        counts = examples[attribute].astype(str).value_counts()
        want = _ranked(counts)
        mine = got[got.attribute == attribute].sort_values("value_index")
        assert list(mine.value) == want
        assert list(mine.value_index) == list(range(len(want)))
        assert list(mine.frequency) == [counts[v] for v in want]


def test_label_index_matches_brute_force(spark, folder, examples):
    got = features.category_label_index(spark, folder, MIN).toPandas().sort_values("label")
    counts = examples.product_category_name.value_counts()
    assert list(got.product_category_name) == _ranked(counts)
    assert list(got.label) == [float(i) for i in range(len(counts))]


def test_split_is_the_md5_rule(spark, folder, examples):
    got = dict(features.train_test_assignment(spark, folder, MIN).collect())
    for pid in examples.product_id:
        digest = hashlib.md5(f"2018:{pid}".encode("utf-8")).hexdigest()
        assert got[pid] == ("train" if digest[:4] < "e666" else "test")
    share = sum(v == "train" for v in got.values()) / len(got)
    assert 0.8 < share < 0.97


def test_model_indices_agree_with_vocabularies(spark, folder, clf):
    vocab = features.feature_vocabularies(spark, folder, MIN).toPandas()
    for attribute, labels in zip(PRODUCT_ATTRIBUTES, clf.feature_model.stages[0].labelsArray):
        mine = vocab[vocab.attribute == attribute].sort_values("value_index")
        assert list(mine.value) == list(labels)
    labels = features.category_label_index(spark, folder, MIN).orderBy("label").collect()
    assert [r.product_category_name for r in labels] == clf.labels


def test_positions_are_the_vector_nonzeros(spark, clf):
    rows = (clf.encoded.select("positions", "feature_width",
                               vector_to_array("features").alias("dense")).collect())
    assert rows
    for r in rows:
        assert r.feature_width == len(r.dense)
        assert r.positions == [i for i, v in enumerate(r.dense) if v != 0.0]
        assert all(r.dense[i] == 1.0 for i in r.positions)


def test_encoded_training_set_columns(spark, folder):
    df = features.encoded_training_set(spark, folder, MIN)
    assert df.columns == ["product_id", "label", "positions", "feature_width"]
    assert df.schema["positions"].dataType.simpleString() == "array<int>"


def test_predictions_and_holdout_quality(spark, clf):
    pred = classifier.predictions(clf, clf.test).toPandas()
    assert len(pred) > 0
    for p, prediction in zip(pred.probability, pred.prediction):
        assert abs(sum(p) - 1.0) < 1e-9
        assert all(0.0 <= x <= 1.0 for x in p)
        assert prediction == float(max(range(len(p)), key=lambda i: (p[i], -i)))
    accuracy = (pred.label == pred.prediction).mean()
    majority = pred.label.value_counts(normalize=True).max()
    assert accuracy > majority
    holdout = metrics.holdout(clf.score(clf.test)).collect()[0]
    assert holdout.accuracy == pytest.approx(accuracy)
    assert holdout.precision == holdout.recall == holdout.f1 == holdout.accuracy


def test_refit_agrees(spark, folder, clf):
    again = classifier.fit_category_classifier(spark, folder, MIN)
    a = classifier.predictions(clf, clf.test).select("product_id", "prediction")
    b = classifier.predictions(again, again.test).select("product_id", F.col("prediction").alias("p2"))
    both = a.join(b, "product_id").toPandas()
    assert (both.prediction == both.p2).mean() >= 0.99


def test_loss_history_laws(spark, clf):
    hist = [r.objective for r in classifier.loss_history(spark, clf).orderBy("iteration").collect()]
    assert 1 < len(hist) <= 61
    assert all(v > 0 for v in hist)
    assert all(b <= a * (1 + 1e-9) for a, b in zip(hist, hist[1:]))
    assert hist[-1] < hist[0]


def test_training_metrics_match_spark_summary(spark, clf):
    scored = clf.score(clf.train)
    counts = metrics.confusion(scored)
    assert counts.agg(F.sum("rows")).collect()[0][0] == clf.train.count()
    per = {r.label: r for r in metrics.per_label(counts, clf.label_index(spark)).collect()}
    summary = clf.model.evaluate(clf.train)
    for i, label in enumerate(summary.labels):
        r = per[label]
        assert r.precision_pct == pytest.approx(100 * summary.precisionByLabel[i])
        assert r.recall_pct == pytest.approx(100 * summary.recallByLabel[i])
        assert r.f1_pct == pytest.approx(100 * summary.fMeasureByLabel()[i])
        assert r.fpr_pct == pytest.approx(100 * summary.falsePositiveRateByLabel[i])
    w = metrics.weighted(counts, clf.label_index(spark)).collect()[0]
    assert w.accuracy == pytest.approx(summary.accuracy)
    assert w.weighted_precision == pytest.approx(summary.weightedPrecision)
    assert w.weighted_recall == pytest.approx(w.accuracy)
    assert w.weighted_f1 == pytest.approx(summary.weightedFMeasure())


def test_metrics_fixture(spark):
    # Class 2 is never predicted, so it scores 0.
    scored = spark.createDataFrame(
        [(0.0, 0.0)] * 3 + [(0.0, 1.0)] + [(1.0, 1.0)] * 2 + [(2.0, 0.0), (2.0, 1.0)],
        "label double, prediction double")
    labels = spark.createDataFrame([(0.0,), (1.0,), (2.0,)], "label double")
    per = {r.label: r for r in metrics.per_label(metrics.confusion(scored), labels).collect()}
    assert (per[0.0].precision_pct, per[0.0].recall_pct, per[0.0].f1_pct, per[0.0].fpr_pct) == \
        pytest.approx((75, 75, 75, 25))
    assert (per[1.0].precision_pct, per[1.0].recall_pct, per[1.0].f1_pct, per[1.0].fpr_pct) == \
        pytest.approx((50, 100, 66.666667, 33.333333))
    assert (per[2.0].precision_pct, per[2.0].recall_pct, per[2.0].f1_pct, per[2.0].fpr_pct) == \
        (0, 0, 0, 0)
    w = metrics.weighted(metrics.confusion(scored), labels).collect()[0]
    assert (w.accuracy, w.weighted_precision, w.weighted_recall, w.weighted_f1) == \
        pytest.approx((0.625, 0.5, 0.625, 0.541667), abs=1e-6)
    h = metrics.holdout(scored).collect()[0]
    assert tuple(h) == pytest.approx((0.625,) * 4)


def test_job_saves_model_and_metrics(spark, folder, scratch):
    out = f"{scratch}/job"
    rows = {(r.split, r.metric): r.value
            for r in job.category_classifier_job(spark, folder, out, MIN).collect()}
    assert len(rows) == 8 and all(0.0 <= v <= 1.0 for v in rows.values())
    assert rows[("train", "weighted_recall")] == pytest.approx(rows[("train", "accuracy")])
    assert len({rows[("test", m)] for m in ("accuracy", "precision", "recall", "f1")}) == 1
    for table in ("training_loss_history", "per_label_metrics", "confusion_counts",
                  "decode_test_labels", "row_counts"):
        assert spark.read.parquet(f"{out}/{table}").count() > 0
    from pyspark.ml import PipelineModel
    from pyspark.ml.classification import LogisticRegressionModel
    assert PipelineModel.load(f"{out}/model/features")
    assert LogisticRegressionModel.load(f"{out}/model/classifier").numClasses == 7


def test_default_threshold_gives_empty_results(spark, folder):
    assert classifier.category_predictions(spark, folder).count() == 0
    assert metrics.holdout_metrics(spark, folder).columns == ["accuracy", "precision", "recall", "f1"]


def test_share_threshold_beats_the_majority_class(spark, folder, scratch):
    out = f"{scratch}/share"
    rows = {(r.split, r.metric): r.value
            for r in job.category_classifier_by_share(spark, folder, out).collect()}
    assert len(rows) == 8
    sizes = [r["rows"] for r in spark.read.parquet(f"{out}/confusion_counts").groupBy("label")
             .agg(F.sum("rows").alias("rows")).collect()]
    assert rows[("train", "accuracy")] > max(sizes) / sum(sizes)


def test_fit_summary_and_scored_catalog(spark, folder, examples, clf):
    fit, = classifier.category_classifier_fit(spark, folder, MIN).collect()
    widths = [examples[a].nunique() - 1 for a in PRODUCT_ATTRIBUTES]
    assert (fit.classes, fit.feature_width) == (examples.product_category_name.nunique(), sum(widths))
    assert 0 < fit.iterations <= 60 and fit.final_objective < fit.initial_objective
    scored = classifier.score_catalog_products(spark, folder, MIN).toPandas()
    assert sorted(scored.product_id) == sorted(examples.product_id)
    assert list(scored.predicted_category) == [clf.labels[int(p)] for p in scored.prediction]
    truth = scored.merge(examples, on="product_id")
    assert (truth.matches == (truth.predicted_category == truth.product_category_name)).all()
    assert truth.matches.mean() > examples.product_category_name.value_counts(normalize=True).max()


@pytest.mark.parametrize("query,template", [
    (features.feature_vocabularies, features.FEATURE_VOCABULARIES_SQL_TEMPLATE),
    (features.category_label_index, features.CATEGORY_LABEL_INDEX_SQL_TEMPLATE),
    (features.train_test_assignment, features.TRAIN_TEST_ASSIGNMENT_SQL_TEMPLATE),
    (metrics.decode_test_labels, features.DECODE_TEST_LABELS_SQL_TEMPLATE),
    (features.encoded_training_set, features.ENCODED_TRAINING_SET_SQL_TEMPLATE),
], ids=["feature_vocabularies", "category_label_index", "train_test_assignment",
        "decode_test_labels", "encoded_training_set"])
def test_training_data_matches_sql(spark, folder, query, template):
    assert_same_rows(query(spark, folder, MIN), folder, template.format(min_products=MIN))


def test_train_test_split_keyed_and_random(spark, folder):
    examples = category_training_set(spark, folder, MIN, keep_id=True)
    train, test = features.train_test_split(examples, key="product_id")
    keyed = dict(features.train_test_assignment(spark, folder, MIN).collect())
    assert {r.product_id for r in train.collect()} == {p for p, s in keyed.items() if s == "train"}
    assert {r.product_id for r in test.collect()} == {p for p, s in keyed.items() if s == "test"}
    everything, nothing = features.train_test_split(examples, (1, 0), key="product_id")
    assert (everything.count(), nothing.count()) == (examples.count(), 0)
    a, b = features.train_test_split(examples)
    assert a.count() + b.count() == examples.count()


def test_training_only_vocabulary_scores_unseen_values(spark, folder):
    clf = classifier.fit_category_classifier(spark, folder, MIN, vocabulary_from="train")
    rows = (clf.encoded.select("positions", "feature_width",
                               vector_to_array("features").alias("dense")).collect())
    for r in rows:
        assert r.feature_width == len(r.dense)
        assert r.positions == [i for i, v in enumerate(r.dense) if v != 0.0]
    # Made-up new product with attribute values no training product has.
    new = spark.createDataFrame(
        [("new-1", 987654, 987654, 99, 987654, 9876, 9876, 9876)],
        "product_id string, product_name_lenght bigint, product_description_lenght bigint, "
        "product_photos_qty bigint, product_weight_g bigint, product_length_cm bigint, "
        "product_height_cm bigint, product_width_cm bigint")
    scored = classifier.score_products(spark, clf, new).collect()
    assert len(scored) == 1 and scored[0].predicted_category in clf.labels
    assert abs(sum(scored[0].probability) - 1.0) < 1e-9
    test_pred = classifier.predictions(clf, clf.test).toPandas()
    assert (test_pred.label == test_pred.prediction).mean() > \
        test_pred.label.value_counts(normalize=True).max()


def test_no_more_gradients_than_cores(spark, folder, monkeypatch):
    cores, parts = spark.sparkContext.defaultParallelism, []
    products = spark.read.parquet(f"{folder}/products.parquet").repartition(3 * cores)
    fit = classifier.LogisticRegression.fit
    monkeypatch.setattr(classifier.LogisticRegression, "fit",
                        lambda self, rows: parts.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    source = Marketplace(spark, frames={"products": products})
    assert classifier.fit_category_classifier(spark, source, MIN, max_iter=1) is not None
    assert parts == [cores]
