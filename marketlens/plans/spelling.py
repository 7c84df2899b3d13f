"""City names that are probably spellings of one city.

City reports compare names exactly, so each spelling is a city of its own
there; this list shows which ones to bring together.

Plan notes: no two names are compared.  Names one edit apart agree once a
character is deleted, so every name is filed under each of its deletions and
equal entries are joined.  A name of n characters has n entries, and an entry
says exactly which edit it stands for, so nothing is left to verify.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import Source, marketplace


def city_names(spark: SparkSession, source: Source) -> DataFrame:
    """``(name, rows)``: how many buyers and sellers have each city name, as stored."""
    m = marketplace(spark, source)
    cities = m.buyers.select(F.col("customer_city").alias("name")).unionAll(
        m.merchants.select("seller_city"))
    return cities.dropna().groupBy("name").agg(F.count(F.lit(1)).alias("rows"))


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of distinct words that one inserted, deleted or replaced
    code point turns into each other; each pair once, ``words`` has one column ``word``."""
    cut = words.select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("at")).where(
        "word != ''").select(
        "word", "at", F.expr("concat(substring(word, 1, at - 1), substring(word, at + 1))").alias("rest"))
    # Replaced: the same is left without the character at one place.
    other = cut.select(F.col("word").alias("b"), "at", "rest")
    replaced = cut.join(other, ["at", "rest"]).where("word < b").select(F.col("word").alias("a"), "b")
    # Deleted: what is left is a word itself. In "aab" either a may go.
    deleted = cut.select(F.col("word").alias("a"), F.col("rest").alias("b")).distinct().join(
        words.select(F.col("word").alias("b")), "b").select("a", "b")
    return replaced.unionByName(deleted)


def spelling_variants(names: DataFrame) -> DataFrame:
    """Pairs of names whose lower-cased forms are equal or one edit apart.

    ``names`` has one row per ``name`` with its number of ``rows``.  ``city`` is the
    name with more rows, or the first in code point order on a tie.
    """
    names = names.withColumn("word", F.lower("name")).checkpoint()
    a = names.select(F.struct("rows", "name").alias("a"), F.col("word").alias("a_word"))
    b = names.select(F.struct("rows", "name").alias("b"), F.col("word").alias("b_word"))
    same = a.join(b, F.col("a_word") == F.col("b_word")).where("a.name < b.name").select(
        "a", "b", F.lit(0).alias("edits"))
    near = one_edit_pairs(names.select("word").distinct()).toDF("a_word", "b_word")
    near = near.join(a, "a_word").join(b, "b_word").select("a", "b", F.lit(1).alias("edits"))
    a_first = F.expr("a.rows > b.rows or (a.rows = b.rows and a.name < b.name)")
    ordered = same.unionByName(near).select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("city"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("variant"), "edits")
    return ordered.select(
        F.col("city.name").alias("city"), F.col("variant.name").alias("variant"),
        F.col("city.rows").alias("city_rows"), F.col("variant.rows").alias("variant_rows"), "edits")


def city_spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Pairs of city names that differ only by case or by one character."""
    return spelling_variants(city_names(spark, source))


# The same result in SQL (DuckDB), comparing all pairs of names; the tests
# check the query against it.
CITY_SPELLING_VARIANTS_SQL = """
WITH names AS (
  SELECT name, lower(name) AS word, count(*) AS n
  FROM (SELECT customer_city AS name FROM buyers UNION ALL SELECT seller_city FROM merchants)
  WHERE name IS NOT NULL GROUP BY name),
cuts AS (SELECT DISTINCT word, list_transform(range(1, length(word) + 1),
           lambda i: substring(word, 1, i - 1) || substring(word, i + 1)) AS cuts FROM names)
SELECT a.name AS city, b.name AS variant, a.n AS city_rows, b.n AS variant_rows,
       CAST(a.word != b.word AS INTEGER) AS edits
FROM names a JOIN names b ON a.n > b.n OR (a.n = b.n AND a.name < b.name)
JOIN cuts c ON c.word = a.word JOIN cuts d ON d.word = b.word
WHERE a.word = b.word OR list_contains(c.cuts, b.word) OR list_contains(d.cuts, a.word)
   OR (length(a.word) = length(b.word)
       AND len(list_filter(range(1, length(a.word) + 1), lambda i: c.cuts[i] = d.cuts[i])) > 0)
"""
