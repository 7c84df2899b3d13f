"""Products to suggest to each buyer, learned from what similar buyers bought.

Purchases are factorised (alternating least squares for implicit feedback):
each person and product becomes a short vector, and a person is offered the
products whose vectors fit theirs best.

Most persons bought one or two products, so very many have bought the same.
They also have the same vector, hence products are ranked once for each distinct
set of purchases and not for each person. Products that can't be among the best
are left out by bounds, so that few of all pairs are scored.

How good the suggestions are is measured on a model of its own, fitted without
one purchase of every person who made several.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.ml.best_matches import best_matches
from marketlens.operators import dense_numbers
from marketlens.session import fresh_folder
from marketlens.sources.tables import Source, marketplace

DEFAULT_K = 10
RANK = 8
ITERATIONS = 10
REG_PARAM = 0.05
CONFIDENCE = 40.0
#: Sets of purchases and products that meet in one task, at most about so many of each.
SETS_AT_ONCE, PRODUCTS_AT_ONCE = 1 << 18, 1 << 19


def bought_products(spark: SparkSession, source: Source) -> DataFrame:
    """Distinct ``(customer_unique_id, product_id)``, over all accounts of each person."""
    m = marketplace(spark, source)
    persons = m.buyers.select("customer_id", "customer_unique_id").dropna()
    orders = m.purchases.select("order_id", "customer_id").join(persons, "customer_id")
    return (m.order_lines.select("order_id", "product_id").join(m.products.select("product_id"), "product_id")
            .join(orders, "order_id").select("customer_unique_id", "product_id").distinct())


def fit_tastes(bought: DataFrame, seed: int = 2018) -> ALSModel:
    """Vectors of persons and products from distinct rows ``(person, product)`` of dense numbers."""
    return ALS(userCol="person", itemCol="product", ratingCol="bought", implicitPrefs=True, rank=RANK,
               maxIter=ITERATIONS, regParam=REG_PARAM, alpha=CONFIDENCE, seed=seed).fit(
        bought.select(F.col("person").cast("int"), F.col("product").cast("int"), F.lit(1.0).alias("bought")))


def _best_offers(rank: int, k: int):
    """The ``k`` best of some products for some sets of purchases, as rows (shown, offers)."""

    def vectors(column) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy().reshape(-1, rank)

    def offer(sets: pa.Table, products: pa.Table) -> pa.Table:
        ids = products["id"].to_numpy()
        order = np.argsort(ids)
        lists = sets["products"].combine_chunks()
        owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
        own = lists.flatten().to_numpy()
        at = np.searchsorted(ids, own, sorter=order)
        here = at < len(ids)
        here[here] = ids[order[at[here]]] == own[here]
        numbers, scores = best_matches(vectors(sets["taste"]), vectors(products["features"]), k,
                                       (owner[here], order[at[here]]))
        some = np.isfinite(scores)
        offers = pa.StructArray.from_arrays([pa.array(-scores[some].astype(np.float64)),
                                             pa.array(ids[numbers[some]].astype(np.int64))], ["loss", "product"])
        ends = np.append(0, np.cumsum(some.sum(axis=1)))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), offers)
        return pa.table({"shown": sets["shown"], "offers": lists})

    return offer


def rank_products(model: ALSModel, bought: DataFrame, k: int) -> DataFrame:
    """The ``k`` best products that each person has not bought: person, product, score, place.

    ``bought`` are the distinct purchases that the model was fitted on.
    """
    sets = bought.groupBy("person").agg(F.sort_array(F.collect_list("product")).alias("products"))
    alike = sets.groupBy("products").agg(F.min("person").alias("shown")).checkpoint()
    # Each part of the sets meets each part of the products in a task of its own.
    set_parts = max(2 * bought.sparkSession.sparkContext.defaultParallelism, -(-alike.count() // SETS_AT_ONCE))
    product_parts = max(1, -(-model.itemFactors.count() // PRODUCTS_AT_ONCE))

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    tastes = model.userFactors.select(F.col("id").cast("long").alias("shown"), F.col("features").alias("taste"))
    asking = alike.join(tastes, "shown").select(
        "shown", "products", "taste", F.pmod(F.xxhash64("shown"), F.lit(set_parts)).cast("int").alias("set_part"),
        every(product_parts).alias("product_part"))
    offered = model.itemFactors.select(
        "id", "features", F.pmod(F.xxhash64("id"), F.lit(product_parts)).cast("int").alias("product_part"),
        every(set_parts).alias("set_part"))
    cell = ["set_part", "product_part"]
    found = asking.groupBy(cell).cogroup(offered.groupBy(cell)).applyInArrow(
        _best_offers(model.rank, k), "shown long, offers array<struct<loss:double,product:long>>")
    best = found.groupBy("shown").agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("offers"))), 1, k).alias("offers"))
    return (sets.join(best.join(alike, "shown").select("products", "offers"), "products")
            .select("person", F.posexplode("offers").alias("at", "offer"))
            .select("person", "offer.product", (-F.col("offer.loss")).alias("score"), (F.col("at") + 1).alias("place")))


def hit_rate(bought: DataFrame, k: int) -> DataFrame:
    """How often a purchase kept out of the fit is among the person's suggestions.

    One row: ``persons`` who bought several products, ``hits``, ``hit_rate`` and, to
    compare with, ``random_rate`` of ``k`` products drawn blindly.
    """
    own = Window.partitionBy("person")
    order = F.row_number().over(own.orderBy(F.xxhash64("person", "product")))
    dealt = bought.withColumn("out", (order == 1) & (F.count(F.lit(1)).over(own) > 1)).checkpoint()
    kept, left_out = dealt.where("not out").select("person", "product"), dealt.where("out")
    hits = 0 if left_out.isEmpty() else rank_products(fit_tastes(kept), kept, k).join(
        left_out, ["person", "product"], "left_semi").count()
    products = kept.select("product").distinct().count()
    return left_out.agg(F.count(F.lit(1)).alias("persons"), F.lit(hits).cast("long").alias("hits")).select(
        "persons", "hits", F.try_divide(F.col("hits"), F.col("persons")).alias("hit_rate"),
        F.try_divide(F.lit(float(k)), F.lit(products)).alias("random_rate"))


def product_suggestions(spark: SparkSession, source: Source, out_dir: str | None = None,
                        k: int = DEFAULT_K) -> DataFrame:
    """``k`` products for every person with a purchase, best first, none of which they bought.

    Persons are non-null ``customer_unique_id`` values.  Fewer than ``k`` rows come only
    if others bought fewer such products.  Under ``out_dir`` (default: a new shared folder) are
    saved: ``model``; ``persons`` and ``products``, the numbers it knows them by;
    ``hit_rate``; and ``suggestions``, the result.
    """
    out = (out_dir or fresh_folder(spark, "product_suggestions")).rstrip("/")
    bought = bought_products(spark, source).checkpoint()
    for name, key, number in (("persons", "customer_unique_id", "person"), ("products", "product_id", "product")):
        dense_numbers(bought.select(key).distinct(), number).write.parquet(f"{out}/{name}")
    persons, products = spark.read.parquet(f"{out}/persons"), spark.read.parquet(f"{out}/products")
    numbered = (bought.join(persons, "customer_unique_id").join(products, "product_id")
                .select("person", "product").checkpoint())
    hit_rate(numbered, k).write.parquet(f"{out}/hit_rate")
    if numbered.isEmpty():
        found = numbered.select("person", "product", F.lit(0.0).alias("score"), F.lit(0).alias("place"))
    else:
        model = fit_tastes(numbered)
        model.write().save(f"{out}/model")
        found = rank_products(model, numbered, k)
    (found.join(persons, "person").join(products, "product")
     .select("customer_unique_id", F.col("place").alias("suggestion_rank"), "product_id", "score")
     .write.parquet(f"{out}/suggestions"))
    return spark.read.parquet(f"{out}/suggestions")
