import random
import re
from collections import Counter

import numpy as np
import pytest

from marketlens.llm.quality_forest import IsolationForest, judge_quality


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            repeated.update(range(i, i + 8))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_and_no_labels(spark, documents, document_rows, no_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = {r.doc_id: r for r in judge_quality(documents, labels).collect()}
    for i, text in document_rows:
        r, expected = rows[i], brute_force(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert r.kept == (not r.base_failed)
    assert judge_quality(no_documents, labels).count() == 0


def test_rejects_junk_and_keeps_prose(spark):
    # Prose and junk made up for the test.
    rng = random.Random(1)
    words = [f"{a}{b}" for a in ("ri", "sto", "le", "mar", "on") for b in ("ver", "ne", "af", "ket", "ly")]

    def text(junk):
        chosen = [rng.choice(words) + rng.choice(["", "", "", ","]) for _ in range(rng.randrange(40, 200))]
        chosen = [w + "###" for w in chosen] if junk == 1 else [w.upper() + "!!" for w in chosen] if junk == 2 else chosen
        return " ".join(chosen)

    rows = [(i, text(i % 20)) for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, None if i % 7 == 0 else int(i % 20 not in (1, 2))) for i in range(0, 800)]
                                   + [(None, 1), (5, 1)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in judge_quality(docs, labels).collect() if not r.base_failed}
    junk = [k for i, k in kept.items() if i % 20 in (1, 2)]
    prose = [k for i, k in kept.items() if i % 20 not in (1, 2)]
    assert sum(junk) <= 0.02 * len(junk) and sum(prose) >= 0.99 * len(prose)


@pytest.mark.parametrize("quality", [0, 1])
def test_labels_of_one_kind(spark, documents, document_rows, quality):
    labels = spark.createDataFrame([(i, quality) for i, _ in document_rows], "doc_id long, quality int")
    assert judge_quality(documents, labels).count() == len(document_rows)


def mean_path(rows, point, rng, trees=4000):
    """Splits that part a point from the rows, each by one column at a random value; ends where one row is left."""
    total = 0
    for _ in range(trees):
        left = rows
        while len(left) > 1:
            column = rng.choice(np.flatnonzero(np.ptp(left, axis=0)))
            value = rng.uniform(left[:, column].min(), left[:, column].max())
            left = left[(left[:, column] > value) == (point[column] > value)]
            total += 1
    return total / trees


def test_scores_follow_the_mean_number_of_splits():
    rng = np.random.default_rng(3)
    good, poor = rng.normal(size=(12, 2)), np.array([[6.0, 6.0]])
    rows = np.concatenate([good, poor])
    # Trees end at 4 splits and estimate what is left, so the scores are near the full paths' but not equal.
    scores = IsolationForest(good, poor, trees=2000).score(rows)
    paths = np.array([mean_path(rows, row, rng, 500) for row in rows])
    assert scores.argmax() == paths.argmin() == 12
    assert np.corrcoef(-np.log2(scores), paths)[0, 1] > 0.95
