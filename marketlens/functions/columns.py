"""Column expressions: built-in Spark functions only, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_split(key: Column, seed: int, bound: str,
                below: str = "train", above: str = "test") -> Column:
    """``below`` when the first hex digits of ``md5('<seed>:' || key)`` sort under
    ``bound``, else ``above``.

    The share sent to ``below`` is ``int(bound, 16) / 16 ** len(bound)``.  The
    assignment depends only on the key, so it is the same across runs,
    partitionings and engines, and repeated keys land on the same side.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return (F.when(F.substring(digest, 1, len(bound)) < F.lit(bound), F.lit(below))
            .otherwise(F.lit(above)))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, or 0.0 when the denominator is 0."""
    return F.when(denominator == 0, F.lit(0.0)).otherwise(numerator / denominator)
