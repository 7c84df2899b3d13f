"""Category sets, spelling variants, dense numbers and product suggestions against plain Python."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations
from math import prod

import numpy as np
import pandas as pd
import pytest

from marketlens.ml import suggestions
from marketlens.ml.best_matches import LEAF, _search, best_matches, near_order
from marketlens.ml.suggestions import fit_tastes, product_suggestions, rank_products
from marketlens.operators import dense_numbers
from marketlens.plans.baskets import categories_bought_together, category_baskets, frequent_sets
from marketlens.plans.spelling import spelling_variants
from table_folders import data_dir


def brute_sets(baskets, share):
    held = Counter(s for basket in baskets for n in range(1, len(basket) + 1)
                   for s in combinations(sorted(basket), n))
    return {s: (n, n / len(baskets) / prod(held[c,] / len(baskets) for c in s))
            for s, n in held.items() if len(s) > 1 and n >= 2 and n >= share * len(baskets)}


@pytest.mark.parametrize("share", [0.0, 0.05, 0.25, 1.0])
def test_frequent_sets_equal_all_subsets_counted(spark, share):
    rng = random.Random(5)
    baskets = [rng.sample("abcdefgé", rng.randrange(1, 7)) for _ in range(40)]
    found = frequent_sets(spark.createDataFrame([(b,) for b in baskets], "categories array<string>"), share)
    assert {tuple(r.categories): (r.persons, pytest.approx(r.lift)) for r in found.collect()} == brute_sets(
        baskets, share)


def test_categories_bought_together(spark):
    folder = data_dir("sf0.01")
    baskets = [r.categories for r in category_baskets(spark, folder).collect()]
    found = {tuple(r.categories): (r.persons, pytest.approx(r.lift))
             for r in categories_bought_together(spark, folder).collect()}
    assert found == brute_sets(baskets, 0.001)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    cuts = [b[:i] + b[i + 1:] for i in range(len(b))]
    return a in cuts if len(a) < len(b) else any(
        a[:i] + a[i + 1:] == cut for i, cut in enumerate(cuts)) and len(a) == len(b)


def test_spelling_variants_equal_all_pairs_compared(spark):
    rng = random.Random(2)
    names = {"", "A", "a", "b", "São Paulo", "sao paulo", "são paulo", "são paulo ", "🙂", "🙂🙂", "aab", "ab", "aaab"}
    names |= {"".join(rng.choices("abcD", k=rng.randrange(1, 6))) for _ in range(150)}
    rows = {name: rng.randrange(1, 4) for name in names}
    want = set()
    for a, b in combinations(sorted(rows), 2):
        same = a.lower() == b.lower()
        if same or one_edit(a.lower(), b.lower()):
            city, variant = (a, b) if rows[a] >= rows[b] else (b, a)
            want.add((city, variant, rows[city], rows[variant], int(not same)))
    found = [tuple(r) for r in spelling_variants(
        spark.createDataFrame(list(rows.items()), "name string, rows bigint")).collect()]
    assert len(found) == len(want) and set(found) == want


def test_dense_numbers_have_no_gaps(spark):
    keys = spark.range(0, 1000, 1, 7).where("id % 3 = 0 and id not between 300 and 600")
    numbered = dense_numbers(keys, "number").collect()
    assert sorted(r.number for r in numbered) == list(range(len(numbered)))
    assert len({r.id for r in numbered}) == keys.count()


def test_suggestions_stay_among_similar_buyers(spark):
    """Made-up buyers of five groups, each buying from 40 products of its own."""
    rng = random.Random(1)
    rows = [(person, person % 5 * 40 + i) for person in range(500) for i in rng.sample(range(40), 6)]
    bought = spark.createDataFrame(rows, "person bigint, product bigint")
    found = rank_products(fit_tastes(bought), bought, 10).collect()
    own = set(rows)
    assert not any((r.person, r.product) in own for r in found)
    assert Counter(r.person for r in found) == dict.fromkeys(range(500), 10)
    assert sum(r.person % 5 == r.product // 40 for r in found) >= 0.9 * len(found)


@pytest.mark.parametrize("count", [0, 1, 7, LEAF, 5000])
def test_best_matches_equal_all_pairs_scored(count):
    rng = np.random.default_rng(3)
    queries, vectors = (rng.normal(size=(n, 8)).astype(np.float32) for n in (600, count))
    barred = rng.integers(0, 600, 3000 if count else 0), rng.integers(0, max(count, 1), 3000 if count else 0)
    numbers, scores = best_matches(queries, vectors, 5, barred)
    pairs = queries @ vectors.T
    pairs[barred] = -np.inf
    want = -np.sort(-np.pad(pairs, ((0, 0), (0, 5)), constant_values=-np.inf), axis=1)[:, :5]
    assert np.allclose(-np.sort(-scores, axis=1), want, atol=1e-5)
    some = np.isfinite(scores)
    assert np.allclose(pairs[np.nonzero(some)[0], numbers[some]], scores[some], atol=1e-5)


def test_hopeless_vectors_are_not_scored():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(100 * LEAF, 3)).astype(np.float32)
    vectors = vectors[near_order(vectors, LEAF)]
    leaves = vectors.reshape(100, LEAF, 3)
    query = np.ones((1, 3), np.float32)
    want = np.sort((query @ vectors.T)[0])[-5:]
    spoilt = vectors.copy()
    spoilt[np.repeat(leaves.max(axis=1).sum(axis=1) < 0, LEAF)] = np.nan
    assert np.isnan(spoilt[:, 0]).sum() > 20 * LEAF
    none = np.zeros(0, np.int64)
    _, scores = _search(query, spoilt, leaves.min(axis=1), leaves.max(axis=1), 0, 5, none, none)
    assert np.allclose(np.sort(scores[0]), want)


def test_parts_of_the_products_are_ranked_together(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "PRODUCTS_AT_ONCE", 30)
    rng = random.Random(6)
    own = {(person, product) for person in range(60) for product in rng.sample(range(100), rng.randrange(1, 9))}
    bought = spark.createDataFrame(sorted(own), "person bigint, product bigint")
    model = fit_tastes(bought)
    tastes, products = ({r.id: np.array(r.features) for r in factors.collect()}
                        for factors in (model.userFactors, model.itemFactors))
    found = defaultdict(dict)
    for r in rank_products(model, bought, 10).collect():
        assert r.score == pytest.approx(tastes[r.person] @ products[r.product], abs=1e-5)
        assert (r.person, r.product) not in own
        found[r.person][r.place] = r.score
    for person, taste in tastes.items():
        best = sorted((taste @ v for p, v in products.items() if (person, p) not in own), reverse=True)[:10]
        assert [found[person][place] for place in range(1, 11)] == pytest.approx(best, abs=1e-5)


def test_product_suggestions(spark, scratch):
    found = product_suggestions(spark, data_dir("sf0.01"), os.path.join(scratch, "out")).toPandas()
    persons, products = (pd.read_parquet(f"{scratch}/out/{name}") for name in ("persons", "products"))
    assert set(found.customer_unique_id) == set(persons.customer_unique_id)
    assert set(found.product_id) <= set(products.product_id)
    assert not found.duplicated(["customer_unique_id", "product_id"]).any()
    places = defaultdict(list)
    for row in found.sort_values("suggestion_rank").itertuples():
        places[row.customer_unique_id].append((row.suggestion_rank, -row.score))
    assert all([p for p, _ in some] == list(range(1, 11)) and some == sorted(some) and
               [s for _, s in some] == sorted(s for _, s in some) for some in places.values())
    rate = pd.read_parquet(f"{scratch}/out/hit_rate").iloc[0]
    assert rate.persons > 500 and rate.hit_rate >= 4 * rate.random_rate
    assert os.path.isdir(f"{scratch}/out/model")
