from pyspark.sql import functions as F

from marketlens.llm import lookup


def test_joins_with_few_ids(spark, monkeypatch):
    docs = spark.range(-50, 3000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text")).union(
        spark.createDataFrame([(None, "no id"), (7, "again")], "doc_id long, text string"))
    ids = spark.createDataFrame([(i, i * 2) for i in (-50, -1, 0, 7, 2999, 9999)], "doc_id long, other long")
    for bits in (lookup.BITS, 64):  # 64: most documents share a bit with an id
        monkeypatch.setattr(lookup, "BITS", bits)
        assert sorted(tuple(r) for r in lookup.with_ids(docs, ids).collect()) == [
            (-50, "text", -100), (-1, "text", -2), (0, "text", 0), (7, "again", 14), (7, "text", 14),
            (2999, "text", 5998)]
        left = [r.doc_id for r in lookup.without_ids(docs, ids).collect()]
        assert len(left) == 3052 - 6 and None in left and not {-50, -1, 0, 7, 2999} & set(left)
    assert lookup.without_ids(docs, ids.limit(0)).count() == 3052


def test_only_documents_that_may_be_listed_are_joined(spark):
    docs = spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    ids = spark.range(0, 1000, 10).select(F.col("id").alias("doc_id"))
    maybe, others = lookup._parted(docs, ids)
    assert 100 <= maybe.count() <= 110
    assert maybe.count() + others.count() == 100_000
