"""How categories are reviewed.

Each order review is credited to every product of the order, with
incomplete and duplicate rows removed: two units of one product in an order
count once, two products of one category count twice, and a review id shared
by two orders counts for each.

Plan notes: both inputs are reduced to distinct, complete keys before the
joins (review triples, and (order, product) pairs of the lines), so repeated
units never enter the join; product ids are unique, so the joined rows are
already distinct and need no final de-duplication shuffle.  The score-5
ranking filters on the score in the reviews scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import rank_globally
from marketlens.sources.tables import Source, marketplace

TOP_SCORE = 5


def product_reviews(spark: SparkSession, source: Source, score: int | None = None) -> DataFrame:
    """Distinct complete (product, order, review, score, category) credits.

    ``score``, when given, keeps only reviews with that score.
    """
    m = marketplace(spark, source)
    reviews = m.reviews.select("review_id", "order_id", "review_score").dropna(how="any")
    if score is not None:
        reviews = reviews.where(F.col("review_score") == F.lit(score))
    lines = m.order_lines.select("order_id", "product_id").dropna(how="any").distinct()
    products = m.products.select("product_id", "product_category_name").dropna(how="any")
    credited = (reviews.distinct().join(lines, "order_id", "inner")
                .join(products, "product_id", "inner"))
    return credited.select("product_id", "order_id", "review_id", "review_score",
                           "product_category_name")


def _score_counts(reviews: DataFrame) -> DataFrame:
    return (reviews.groupBy("product_category_name", "review_score")
            .agg(F.count(F.lit(1)).alias("count_of_reviews")))


def category_review_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Credited reviews per (category, score), by score then count, both descending."""
    return _score_counts(product_reviews(spark, source)).orderBy(
        F.col("review_score").desc(), F.col("count_of_reviews").desc(),
        F.col("product_category_name").asc())


def five_star_review_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Categories ranked by their number of credited score-5 reviews."""
    counts = _score_counts(product_reviews(spark, source, score=TOP_SCORE))
    ranked = rank_globally(counts, [F.col("count_of_reviews").desc(),
                                    F.col("product_category_name").asc()])
    return ranked.select("rank", "product_category_name", "count_of_reviews")


def complaint_words(spark: SparkSession, source: Source) -> DataFrame:
    """Words of review messages, with how typical each is of bad reviews.

    Bad reviews have score 1 or 2, good ones 4 or 5.  ``ratio`` compares the shares
    of bad and of good messages that hold the word, smoothed by half a message: above 1
    it is typical of complaints.  A word is a run of letters with their combining
    marks, lower-cased, accents kept.
    """
    reviews = (marketplace(spark, source).reviews
               .where(F.col("review_score").isin(1, 2, 4, 5) & F.col("review_comment_message").isNotNull())
               .dropDuplicates(["review_id", "order_id"])
               .select((F.col("review_score") < 3).alias("bad"), F.lower("review_comment_message").alias("message")))
    counts = [F.count_if("bad").alias("bad_reviews"), F.count_if(~F.col("bad")).alias("good_reviews")]
    words = reviews.select("bad", F.explode(F.array_distinct(F.regexp_extract_all(
        "message", F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0)))).alias("word")).groupBy("word").agg(*counts)
    totals = reviews.agg(*counts)

    def share(kind: str):
        return (F.col(kind) + 0.5) / (totals.select(kind).scalar() + 1)

    return words.select("word", "bad_reviews", "good_reviews",
                        (share("bad_reviews") / share("good_reviews")).alias("ratio"))


# The same results in SQL (DuckDB), with the default parameters; the tests
# check each query against its statement.
PRODUCT_REVIEWS_SQL = """
SELECT DISTINCT l.product_id, r.order_id, r.review_id, r.review_score, p.product_category_name
FROM reviews r JOIN order_lines l ON r.order_id = l.order_id
JOIN products p ON l.product_id = p.product_id
WHERE r.review_id IS NOT NULL AND r.order_id IS NOT NULL AND r.review_score IS NOT NULL
  AND l.product_id IS NOT NULL AND p.product_category_name IS NOT NULL
"""

CATEGORY_REVIEW_SCORES_SQL = f"""
SELECT product_category_name, review_score, CAST(count(*) AS BIGINT) AS count_of_reviews
FROM ({PRODUCT_REVIEWS_SQL}) r GROUP BY product_category_name, review_score
"""

FIVE_STAR_REVIEW_COUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count_of_reviews DESC, product_category_name ASC)
            AS INTEGER) AS rank,
       product_category_name, count_of_reviews
FROM ({CATEGORY_REVIEW_SCORES_SQL}) s WHERE review_score = {TOP_SCORE}
"""

COMPLAINT_WORDS_SQL = r"""
WITH messages AS (
  SELECT DISTINCT review_id, order_id, review_score < 3 AS bad, lower(review_comment_message) AS message
  FROM reviews WHERE review_score IN (1, 2, 4, 5) AND review_comment_message IS NOT NULL),
totals AS (SELECT count(*) FILTER (WHERE bad) AS b, count(*) FILTER (WHERE NOT bad) AS g FROM messages),
words AS (
  SELECT bad, unnest(list_distinct(regexp_extract_all(message, '\p{L}[\p{L}\p{M}]*'))) AS word FROM messages),
counts AS (
  SELECT word, count(*) FILTER (WHERE bad) AS bad_reviews, count(*) FILTER (WHERE NOT bad) AS good_reviews
  FROM words GROUP BY word)
SELECT word, bad_reviews, good_reviews,
       ((bad_reviews + 0.5) / (b + 1)) / ((good_reviews + 0.5) / (g + 1)) AS ratio
FROM counts, totals
"""
