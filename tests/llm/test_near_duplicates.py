import random
import re

import pytest

from marketlens.llm import near_duplicates
from marketlens.llm.components import connected_components
from marketlens.llm.near_duplicates import group_near_duplicates


def brute_force(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def family(n):
    """Near copies made up for the test: each changes a few words of one text or of another copy."""
    rng = random.Random(n)
    texts = [[f"w{rng.randrange(900)}" for _ in range(120)] for _ in range(3)]
    for _ in range(n):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(1, 5)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(99)}"
        texts.append(words)
    return [(i * 3 % 1009, " ".join(words)) for i, words in enumerate(texts)]


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 50)])
def test_groups_of_documents(documents, document_rows, size, percent):
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in group_near_duplicates(documents, size, percent).collect()}
    assert found == brute_force(document_rows, size, percent)


@pytest.mark.parametrize("common", [near_duplicates.COMMON_WORDS, (0.0, 3), (1.0, 10**6)])
def test_a_large_family(spark, common, monkeypatch):
    monkeypatch.setattr(near_duplicates, "COMMON_WORDS", common)
    rows = family(700)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(docs, 3, 90).collect()}
    assert found == brute_force(rows, 3, 90)


def test_null_ids_and_no_rows(spark, no_documents):
    assert group_near_duplicates(no_documents).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (4, "a b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in group_near_duplicates(rows).collect()) == [
        (0, 0), (0, 0), (4, 4)]


def test_components_of_paths(spark):
    paths = [(i, i + 1) for i in range(40)] + [(i + 100, i + 101) for i in range(0, 20, 2)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(paths, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i + 101: i + 100 for i in range(0, 20, 2)}
