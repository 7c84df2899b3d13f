from collections import Counter

import numpy as np
import pytest

from marketlens.llm import passages
from marketlens.llm.repeated_bytes import remove_repeated_bytes, repeated_starts


def brute_force(rows, length):
    texts = {i: (t or "").encode() for i, t in rows}
    seen = Counter(t[s:s + length] for t in texts.values() for s in range(len(t) - length + 1))
    result = {}
    for i, text in texts.items():
        gone = bytearray(len(text))
        for s in range(len(text) - length + 1):
            if seen[text[s:s + length]] > 1:
                gone[s:s + length] = b"\1" * length
        runs = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        result[i] = (len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g))
    return result


@pytest.mark.parametrize("alphabet", [2, 4, 250])
@pytest.mark.parametrize("length", [8, 13, 40])
def test_repeated_starts(alphabet, length):
    rng = np.random.default_rng(alphabet * length)
    texts = [rng.integers(0, alphabet, rng.integers(length, 120)).astype(np.uint8) for _ in range(40)]
    texts += [np.concatenate([t[5:], t[:50]]) for t in texts[:10]] + [np.zeros(90, np.uint8)]
    offsets = np.append(0, np.cumsum([len(t) for t in texts]))
    whole = b"".join(t.tobytes() for t in texts)
    inside = [s for a, b in zip(offsets, offsets[1:]) for s in range(a, b - length + 1)]
    seen = Counter(whole[s:s + length] for s in inside)
    expected = np.zeros(len(whole), bool)
    expected[[s for s in inside if seen[whole[s:s + length]] > 1]] = True
    assert (repeated_starts(np.frombuffer(whole, np.uint8), offsets, length) == expected).all()


@pytest.mark.parametrize("common", [(passages.COMMON_SHARE, passages.COMMON_LEAST), (0.0, 2), (0.0, 10**9)])
def test_removes_all_occurrences(documents, document_rows, common, monkeypatch):
    monkeypatch.setattr(passages.common_grams, "__defaults__", common)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
             for r in remove_repeated_bytes(documents).collect()}
    assert found == brute_force(document_rows, 400)
    assert sum(n for _, n, _, _ in found.values()) > 5000


@pytest.mark.parametrize("common", [(passages.COMMON_SHARE, passages.COMMON_LEAST), (0.0, 10**9)])
def test_line_said_several_times_in_one_document(spark, common, monkeypatch):
    monkeypatch.setattr(passages.common_grams, "__defaults__", common)
    rng = np.random.default_rng(3)
    # Lines of random letters, made up for the test.
    rows = [(i, bytes(rng.integers(97, 123, period).astype(np.uint8)).decode() * times)
            for i, (period, times) in enumerate([(250, 5), (250, 1), (368, 3), (369, 3), (370, 3), (399, 2), (7, 58)])]
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
             for r in remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == brute_force(rows, 400)
    assert found[0][1] == 1250


def test_null_ids_and_no_rows(spark, no_documents):
    assert remove_repeated_bytes(no_documents).count() == 0
    rows = spark.createDataFrame([(None, "word " * 200)] * 2, "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_bytes(rows).collect()] == [0, 0]
