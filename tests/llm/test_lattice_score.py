"""Word counts equal plain ones, and a word's probability is the sum over all ways to write it."""

import math
import os
import re
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import corpus_values
from marketlens.llm.lattice_score import Lattice, Pieces, document_likelihoods, score_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def pieces():
    with open(VOCABULARY, "rb") as file:
        return Pieces(file.read())


def test_all_segmentations_count(pieces):
    weights = np.log(pieces.expected)
    lattice = Lattice(pieces, weights)

    def all_ways(text):
        @lru_cache(None)
        def rest(at):
            return 1.0 if at == len(text) else sum(
                math.exp(weights[pieces.strings[text[at:end]]]) * rest(end)
                for end in range(at + 1, len(text) + 1) if text[at:end] in pieces.strings)
        return rest(0)

    for word in ("a", "hello", "unbelievable", "über", "日本🙂", "x=1;"):
        assert lattice.word(word.encode()) == pytest.approx(math.log(all_ways(b" " + word.encode())))
    assert lattice.word(b"ab" * 200_000) < lattice.word(b"ab" * 100_000) < -1e5


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)) + [None]


def expected(rows, out):
    seen = Counter(w for i, text in rows if not out(i) for w in tokens(text))
    n = sum(seen.values())
    return Counter((i, out(i), len(t), sum(seen[w] > 0 for w in t), n,
                    round(sum(math.log10((seen[w] + 1) / (n + len(seen) + 1)) for w in t), 6))
                   for i, text in rows for t in [tokens(text)])


def rounded(found):
    return Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found)


@pytest.mark.parametrize("most", [1, 40, 1 << 18])
def test_counts_equal_brute_force(spark, document_rows, monkeypatch, most):
    """Also where only few words count as common, with repeated and missing ids and a very long text."""
    monkeypatch.setattr(corpus_values.CommonValues.__init__, "__defaults__", (most,))
    rows = [*document_rows, (None, "No id"), (3, "Twice"), (3, "Twice"), (10_001, "Long longer " * 60_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, score string").repartition(4)
    found = score_documents(docs, F.col("doc_id") % 3 == 0, VOCABULARY, spark).collect()
    assert rounded(found) == expected(rows, lambda i: i is not None and math.fmod(i, 3) == 0)
    assert all(r.score < 0 for r in found)


def test_of_a_table(spark, documents, document_rows, no_documents, scratch):
    documents.write.parquet(f"{scratch}/documents.parquet")
    found = document_likelihoods(spark, scratch).collect()
    assert rounded(found) == expected(document_rows, lambda i: zlib.crc32(str(i).encode()) % 7 == 2)
    no_documents.write.parquet(f"{scratch}/none/documents.parquet")
    assert document_likelihoods(spark, f"{scratch}/none").count() == 0


def test_usual_text_is_likelier(spark):
    """Made-up texts of equal length: one like the training texts, and one of their letters mixed."""
    rows = [(i, "the river runs past the old stone bridge") for i in range(1, 60)]
    rows += [(60, "the old river runs past the stone bridge"), (120, "eht dlo revir snur tsap eht enots egdirb")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.score for r in score_documents(docs, F.col("doc_id") % 60 == 0, VOCABULARY, spark).collect()}
    assert found[60] > found[120] + 10
