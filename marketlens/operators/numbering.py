"""Dense numbers for keys, as algorithms on integers and bitmaps need them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_numbers(keys: DataFrame, name: str) -> DataFrame:
    """Adds ``name``: 0, 1, 2, ... without gaps, in any order.

    Rows are numbered where they are; only the number of rows per partition is
    added up in one place.  The numbered rows are stored, so a lost executor
    can't number them anew.
    """
    # Spark's own ids hold the partition above bit 33 and the row within it below.
    stored = keys.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part, row = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    sizes = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return (stored.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + row).drop("_id", "_part", "_start"))
