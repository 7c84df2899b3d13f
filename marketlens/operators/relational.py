"""Relational building blocks used across the marketplace analyses.

They are thin compositions of DataFrame operators, chosen for how they plan
on a large cluster:

* counts are attached to detail rows by aggregating (partial aggregation
  before the shuffle) and joining back, instead of a window over the key,
  which would send a whole hot key to one task.  Keys with more rows than
  one task should take are cut into slices, so their rows never meet in one
  task (see :func:`attach_counts`);
* top-k uses ``orderBy`` + ``limit``, which plans as a per-partition top-k
  (``TakeOrderedAndProject``) rather than a full sort;
* per-group top-k uses ``row_number`` with a rank filter, which Spark turns
  into a partial per-partition limit ahead of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# A key with more rows than this is hot: its rows are cut into slices of about
# this size instead of being shuffled to one task.  Hot keys number at most rows / HOT_KEY_ROWS,
# which bounds the broadcast list (100 per billion rows).
HOT_KEY_ROWS = 10_000_000


def attach_counts(detail: DataFrame, counts: DataFrame, key: str, name: str,
                  hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Inner-join ``counts`` (one row per key, count column ``name``) to ``detail``.

    ``counts`` must count rows of a table that ``detail`` is part of, so at
    most ``rows / hot_rows`` keys exceed ``hot_rows``; the broadcast list of
    their slice numbers is as short.  A hot key's rows are dealt to slices by
    hash and its count is repeated once per slice, so one join on key and
    slice serves all rows.
    """
    slices = F.greatest(F.ceil(F.col(name) / F.lit(max(1, hot_rows))), F.lit(1)).cast("bigint")
    hot = counts.where(F.col(name) > F.lit(hot_rows)).select(key, slices.alias("_slices"))
    own_slice = F.pmod(F.xxhash64(*detail.columns), F.coalesce("_slices", F.lit(1).cast("bigint")))
    sliced = (detail.join(F.broadcast(hot), key, "left")
              .withColumn("_slice", own_slice).drop("_slices"))
    repeated = counts.withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("bigint"), slices - 1)))
    return sliced.join(repeated, [key, "_slice"], "inner").drop("_slice")


def count_per_key_joined_back(df: DataFrame, key: str, name: str,
                              hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Tag every row with the number of rows sharing its non-null ``key``.

    Rows whose key is null are dropped.  The count column ``name`` is
    ``bigint`` and comes right after the key.
    """
    keyed = df.where(F.col(key).isNotNull())
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    others = [c for c in keyed.columns if c != key]
    return attach_counts(keyed, counts, key, name, hot_rows).select(key, name, *others)


def top_k(df: DataFrame, k: int | None, order: Sequence[Column]) -> DataFrame:
    """Sort by ``order`` and keep the first ``k`` rows (all rows when ``k`` is None)."""
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def rank_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                       k: int | None = None, rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... inside each group by ``order``; keep ranks up to ``k``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked if k is None else ranked.where(F.col(rank_col) <= k)


def rank_globally(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1, 2, ... by ``order``.

    A global ranking needs every row in one ordered sequence, so use it only
    on small aggregated results (for example one row per category).
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def keyed_anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` with a non-null ``key`` that no row of ``right`` has."""
    return left.where(F.col(key).isNotNull()).join(
        right.select(key).where(F.col(key).isNotNull()), key, "left_anti")
