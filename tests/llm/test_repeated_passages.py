import re

import pyarrow as pa
import pytest

from marketlens.llm import passages
from marketlens.llm.repeated_passages import ONE_CHARACTER, later_occurrences, remove_repeated_passages


def brute_force(rows, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first, result = {}, {}
    for i in sorted(words):
        removed = set()
        for s in range(len(words[i]) - window + 1):
            if first.setdefault(tuple(words[i][s:s + window]), (i, s)) != (i, s):
                removed.update(range(s, s + window))
        result[i] = (len(words[i]), len(removed),
                     " ".join(w for k, w in enumerate(words[i]) if k not in removed))
    return result


@pytest.mark.parametrize("common", [(passages.COMMON_SHARE, passages.COMMON_LEAST), (0.0, 2), (0.0, 10**9)])
def test_removes_what_starts_earlier(documents, document_rows, common, monkeypatch):
    # The second setting makes all repeated grams common, which spreads copies; the third makes none.
    monkeypatch.setattr(passages.common_grams, "__defaults__", common)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text)
             for r in remove_repeated_passages(documents).collect()}
    assert found == brute_force(document_rows, 20)
    assert sum(n for _, n, _ in found.values()) > 1000


@pytest.mark.parametrize("common", [(passages.COMMON_SHARE, passages.COMMON_LEAST), (0.0, 10**9)])
def test_phrase_said_several_times_in_one_document(spark, common, monkeypatch):
    monkeypatch.setattr(passages.common_grams, "__defaults__", common)
    # Phrases of numbered words, made up for the test.
    rows = [(i, " ".join(f"d{i}w{k}" for k in range(words)) + " ") for i, words in enumerate([3, 15, 16, 17, 19, 1])]
    rows = [(i, phrase * times) for (i, phrase), times in zip(rows, [15, 4, 3, 3, 2, 40])]
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text)
             for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == brute_force(rows, 20)
    assert found[0][1] == 42


def test_null_ids_and_no_rows(spark, no_documents):
    assert remove_repeated_passages(no_documents).count() == 0
    text = "word " * 50
    rows = spark.createDataFrame([(None, text), (None, text)], "doc_id long, text string")
    assert [(r.n_words, r.n_removed) for r in remove_repeated_passages(rows).collect()] == [(50, 0)] * 2


def test_more_different_words_than_characters():
    # Numbered words, made up for the test; the repeated ones come first and last in the sorted numbering.
    many = [str(i) for i in range(ONE_CHARACTER + 10)]
    shared = many[5:30]
    pieces = [" ".join(many), " ".join(["new", *shared, "end"]), " ".join(shared[:19])]
    batch = pa.record_batch({"anchor": pa.array([1, 1, 1]), "doc_id": pa.array([7, 8, 9]),
                             "first": pa.array([0, 100, 0], pa.int32()),
                             "piece": pa.array([p.encode() for p in pieces], pa.binary())})
    found = [row for b in later_occurrences(20)([batch]) for row in b.to_pylist()]
    assert found == [{"doc_id": 8, "first": 101, "end": 126}]
