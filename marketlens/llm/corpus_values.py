"""Looks up values of the whole corpus for what each document holds, and adds them up.

A document holds keys (words, pairs of tokens), and a table says what every key
is worth. A join of the two would send each document's row of the commonest key
to one task. So the common keys, each more than one in `COMMON_KEYS` of all
occurrences and therefore at most that many, go to where the documents are; only
rows of rarer keys are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Common keys number less than this, whatever the size of the corpus: about 6 MB.
COMMON_KEYS = 1 << 18
#: Type of the column `rare`: keys without a value so far, and how often the row holds them.
RARE = "array<struct<key:bigint,times:bigint>>"


class CommonValues:
    """Values of the common keys, looked up by arrays."""

    def __init__(self, values: DataFrame, occurrences: int, names: list[str], most: int = COMMON_KEYS):
        """`values` has key, `uses` (its occurrences, `occurrences` in all) and the columns `names`."""
        rows = values.where(F.col("uses") > occurrences / most).select("key", *names).toPandas().sort_values("key")
        self._keys = rows["key"].to_numpy(np.int64)
        self._values = {name: rows[name].to_numpy() for name in names}

    def __call__(self, keys: np.ndarray, times: np.ndarray, owner: np.ndarray,
                 rows: int) -> tuple[dict[str, np.ndarray], pa.ListArray]:
        """Sums of times * value per row, and each row's rare keys.

        Entry i says that row owner[i] holds keys[i] so many times; owners ascend.
        """
        at = np.minimum(np.searchsorted(self._keys, keys), max(len(self._keys) - 1, 0))
        known = self._keys[at] == keys if len(self._keys) else np.zeros(len(keys), bool)
        sums = {}
        for name, values in self._values.items():
            total = np.zeros(rows, values.dtype)
            np.add.at(total, owner[known], values[at[known]] * times[known])
            sums[name] = total
        ends = np.cumsum(np.bincount(owner[~known], minlength=rows))
        entries = pa.StructArray.from_arrays([pa.array(keys[~known], pa.int64()),
                                              pa.array(times[~known], pa.int64())], ["key", "times"])
        return sums, pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), entries)


def add_rare_values(found: DataFrame, values: DataFrame, names: list[str]) -> DataFrame:
    """Adds the values of `rare` keys to the columns `names` of each row.

    `found` has a unique `row`, `rare` and other columns, which stay; `values` has
    one row per key. Keys that it lacks are worth nothing.
    """
    others = [c for c in found.columns if c not in ("row", "rare")]
    leads = F.coalesce(F.col("at"), F.lit(0)) == 0
    # A row without rare keys gets a key of its own, lest all such rows meet at null.
    entries = found.select("row", F.posexplode_outer("rare").alias("at", "entry"), *others).select(
        "row", F.coalesce("entry.key", F.xxhash64("row")).alias("key"),
        F.coalesce("entry.times", F.lit(0)).alias("times"), *(F.when(leads, F.col(c)).alias(c) for c in others))
    worth = values.select("key", *(F.col(name).alias("one_" + name) for name in names))
    return entries.join(worth, "key", "left").groupBy("row").agg(*(
        (F.max(c) + F.coalesce(F.sum(F.col("times") * F.col("one_" + c)), F.lit(0))).alias(c)
        if c in names else F.max(c).alias(c) for c in others))
