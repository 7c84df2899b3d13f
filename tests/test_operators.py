"""The shared building blocks on tiny made-up frames, with nulls and ties."""

import hashlib
from collections import Counter

from pyspark.sql import functions as F

from marketlens.functions import keyed_split, safe_ratio
from marketlens.operators import (attach_counts, count_per_key_joined_back, keyed_anti_join,
                                  rank_globally, rank_within_groups, top_k)


def test_counts_joined_back_drop_null_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    got = Counter(map(tuple, count_per_key_joined_back(df, "k", "n").collect()))
    assert got == Counter([("a", 2, 1), ("a", 2, 2), ("b", 1, 3)])


def test_attach_counts_same_with_or_without_hot_keys(spark):
    detail = spark.createDataFrame([("a", i) for i in range(5)] + [("b", 9)], "k string, v int")
    counts = detail.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    everything_hot = attach_counts(detail, counts, "k", "n", hot_rows=0)
    nothing_hot = attach_counts(detail, counts, "k", "n", hot_rows=100)
    some_hot = attach_counts(detail, counts, "k", "n", hot_rows=2)
    want = Counter([("a", i, 5) for i in range(5)] + [("b", 9, 1)])
    for df in (everything_hot, nothing_hot, some_hot):
        assert Counter(tuple(r[c] for c in ("k", "v", "n")) for r in df.collect()) == want


def test_top_k_breaks_ties_by_the_given_order(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), (None, 2), ("c", 1)], "city string, n int")
    got = top_k(df, 3, [F.col("n").desc(), F.col("city").asc_nulls_last()]).collect()
    assert [tuple(r) for r in got] == [("a", 2), ("b", 2), (None, 2)]
    assert top_k(df, None, [F.col("n").asc(), F.col("city").asc()]).count() == 4


def test_rankings(spark):
    df = spark.createDataFrame([("x", "p", 3), ("x", "q", 3), ("x", "r", 1), ("y", "p", 5)],
                               "g string, item string, n int")
    ranked = rank_within_groups(df, ["g"], [F.col("n").desc(), F.col("item").asc()], k=2)
    assert sorted(map(tuple, ranked.collect())) == [
        ("x", "p", 3, 1), ("x", "q", 3, 2), ("y", "p", 5, 1)]
    overall = rank_globally(df, [F.col("n").desc(), F.col("item").asc()]).orderBy("rank")
    assert [r["rank"] for r in overall.collect()] == [1, 2, 3, 4]


def test_keyed_anti_join_ignores_null_keys(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    right = spark.createDataFrame([("a",), (None,)], "k string")
    assert [r.k for r in keyed_anti_join(left, right, "k").collect()] == ["b"]


def test_keyed_split_matches_md5(spark):
    df = spark.createDataFrame([(f"id{i}",) for i in range(200)], "key string")
    got = dict(df.select("key", keyed_split(F.col("key"), 7, "8000").alias("s")).collect())
    for key, side in got.items():
        digest = hashlib.md5(f"7:{key}".encode()).hexdigest()
        assert side == ("train" if digest[:4] < "8000" else "test")


def test_safe_ratio(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0)], "a double, b double")
    assert [r[0] for r in df.select(safe_ratio(F.col("a"), F.col("b"))).collect()] == [0.5, 0.0]
