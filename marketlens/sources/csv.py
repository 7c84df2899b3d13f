"""Headered CSV in and out.

The marketplace export arrives as one headered CSV file per table, every
column as text: fields quoted with ``"`` and inner quotes doubled, null as an
empty unquoted field.  Review messages can hold commas, quotes and line
breaks, so the reader parses quoted fields across lines (``multiLine``) and
treats a doubled quote as an escaped quote.  A multi-line CSV file cannot be
split between tasks, so read parallelism comes from the number of files; a
large export should arrive as many files per table.

Reports are written as a folder holding exactly one headered CSV file, and
writing refuses to replace an existing folder.  Only small results (top-k
lists, per-category or per-city aggregates) should be written this way: the
single file is written by one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import TABLE_NAMES, Marketplace

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "encoding": "UTF-8",
}


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """One headered CSV table (a file or a folder of files), all columns nullable text."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


def read_marketplace_csv(spark: SparkSession, folder: str,
                         tables: tuple[str, ...] = TABLE_NAMES) -> Marketplace:
    """The marketplace tables from ``<folder>/<table>.csv``, every column as text."""
    folder = folder.rstrip("/")
    frames = {t: read_csv_table(spark, f"{folder}/{t}.csv") for t in tables}
    return Marketplace(spark, frames=frames)


def read_csv_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read per table from the CSV export (``table_name``, ``rows_read``)."""
    m = read_marketplace_csv(spark, folder)
    counts = [m.table(t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows_read"))
              for t in TABLE_NAMES]
    return reduce(DataFrame.unionByName, counts)


# Values are written exactly: Spark's CSV writer trims surrounding spaces
# unless told not to, and city spellings differ by exactly such spaces.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv_report(df: DataFrame, path: str, order_by: Sequence[Column] = (),
                     single_file: bool = True) -> None:
    """Write ``df`` as headered CSV in the new folder ``path``; fails if it exists.

    ``single_file`` writes one file with its rows in the order of ``order_by``.
    ``df`` is computed in parallel; only its finished rows move to the one task
    that writes, so this is for small results.  Otherwise every partition
    writes its own headered part file, each in that order.
    """
    out = df.repartition(1) if single_file else df
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


# The same result in SQL (DuckDB): the export holds every source row, so each
# table reads back with its source row count.
READ_CSV_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read FROM {t}"
    for t in TABLE_NAMES)
