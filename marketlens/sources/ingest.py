"""Typed ingest of the raw marketplace tables, with quarantine.

Each table is checked against its declared schema: a row is quarantined
when a required key column is null or when a value cannot be read as its
declared type.  Every other row is written unchanged, exact repeats included
(the reports count them), with values cast to the declared types; columns
that are not declared pass through.  Quarantined rows are written as they
arrived, with the first rule they failed.

Output layout: each call writes a new attempt,
``<out>/attempts/<id>/tables/<table>`` (typed Parquet) and
``<out>/attempts/<id>/quarantine/<table>`` (Parquet with ``failed_rule``),
and, once every table is written, a commit record ``<out>/committed/<id>``.
Readers take the latest committed attempt (:func:`ingested_marketplace`), so
a rerun after a stop supersedes the partial attempt: its rows are never read,
and nothing already written is replaced or duplicated.

The seven tables are validated and written concurrently (one Spark job
stream per table), so small tables do not wait behind large ones.  Rows are
counted while the typed table is written; only a table with rows to
quarantine is read a second time.
"""

from __future__ import annotations

import datetime
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.session import fresh_folder
from marketlens.sources.tables import TABLE_NAMES, Marketplace, Source, marketplace

TIMESTAMP = "timestamp_ntz"

# Declared schema of each table.
DECLARED_SCHEMAS: dict[str, str] = {
    "buyers": "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
              "customer_city string, customer_state string",
    "purchases": f"order_id string, customer_id string, order_status string, "
                 f"order_purchase_timestamp {TIMESTAMP}, order_approved_at {TIMESTAMP}, "
                 f"order_delivered_carrier_date {TIMESTAMP}, "
                 f"order_delivered_customer_date {TIMESTAMP}, "
                 f"order_estimated_delivery_date {TIMESTAMP}",
    "order_lines": f"order_id string, order_item_id int, product_id string, seller_id string, "
                   f"shipping_limit_date {TIMESTAMP}, price double, freight_value double",
    "payments": "order_id string, payment_sequential int, payment_type string, "
                "payment_installments int, payment_value double",
    "reviews": f"review_id string, order_id string, review_score int, "
               f"review_comment_title string, review_comment_message string, "
               f"review_creation_date {TIMESTAMP}, review_answer_timestamp {TIMESTAMP}",
    "products": "product_id string, product_category_name string, product_name_lenght bigint, "
                "product_description_lenght bigint, product_photos_qty bigint, "
                "product_weight_g bigint, product_length_cm bigint, product_height_cm bigint, "
                "product_width_cm bigint",
    "merchants": "seller_id string, seller_zip_code_prefix string, seller_city string, "
                 "seller_state string",
}

# Columns a row must have to be usable as a key in the reports.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "buyers": ("customer_id",),
    "purchases": ("order_id", "customer_id"),
    "order_lines": ("order_id", "order_item_id", "product_id", "seller_id"),
    "payments": ("order_id", "payment_sequential"),
    "reviews": ("review_id", "order_id"),
    "products": ("product_id",),
    "merchants": ("seller_id",),
}


INGEST_COUNTS_SCHEMA = ("table_name string, rows_read bigint, rows_written bigint, "
                        "rows_quarantined bigint")


def declared_schema(table: str) -> StructType:
    return StructType.fromDDL(DECLARED_SCHEMAS[table])


def validate(df: DataFrame, table: str) -> DataFrame:
    """The input columns plus ``failed_rule`` (null for a good row) and one
    ``__typed_<col>`` column per declared column holding the cast value."""
    schema = declared_schema(table)
    present = set(df.columns)
    rules = []
    typed = []
    for field in schema.fields:
        raw = F.col(field.name) if field.name in present else F.lit(None)
        cast = raw.try_cast(field.dataType)
        if field.name in REQUIRED_COLUMNS[table]:
            rules.append(F.when(raw.isNull(), F.lit(f"null {field.name}")))
        rules.append(F.when(raw.isNotNull() & cast.isNull(),
                            F.lit(f"not {field.dataType.simpleString()}: {field.name}")))
        typed.append(cast.alias(f"__typed_{field.name}"))
    return df.select("*", F.coalesce(*rules).alias("failed_rule"), *typed)


def _typed_rows(checked: DataFrame, table: str, input_columns: list[str]) -> DataFrame:
    declared = [f.name for f in declared_schema(table).fields]
    extra = [c for c in input_columns if c not in declared]
    return checked.where(F.col("failed_rule").isNull()).select(
        *[F.col(f"__typed_{c}").alias(c) for c in declared], *extra)


def _ingest_table(spark: SparkSession, raw: DataFrame, table: str, attempt: str) -> tuple:
    checked = validate(raw, table)
    seen = Observation()
    counted = checked.observe(seen, F.count(F.lit(1)).alias("rows"),
                              F.count("failed_rule").alias("failed"))
    _typed_rows(counted, table, raw.columns).write.parquet(f"{attempt}/tables/{table}")
    rows, failed = seen.get["rows"], seen.get["failed"]
    bad = checked.where(F.col("failed_rule").isNotNull() if failed else F.lit(False))
    bad.select(*raw.columns, "failed_rule").write.parquet(f"{attempt}/quarantine/{table}")
    return table, rows, rows - failed, failed


COMMIT_SCHEMA = "attempt string, committed_at timestamp"


def ingest_marketplace_tables(spark: SparkSession, source: Source,
                              out_dir: str | None = None) -> DataFrame:
    """Validate, type and write every table; one row of counts per table.

    Columns: ``table_name``, ``rows_read``, ``rows_written``, ``rows_quarantined``.
    ``out_dir`` defaults to a new folder under the shared checkpoint folder.
    """
    m = marketplace(spark, source)
    out = (out_dir or fresh_folder(spark, "ingest")).rstrip("/")
    attempt_id = uuid.uuid4().hex
    attempt = f"{out}/attempts/{attempt_id}"
    with ThreadPoolExecutor(max_workers=len(TABLE_NAMES)) as pool:
        counts = list(pool.map(lambda t: _ingest_table(spark, m.table(t), t, attempt),
                                TABLE_NAMES))
    commit = spark.createDataFrame(
        [(attempt_id, datetime.datetime.now(datetime.timezone.utc))], COMMIT_SCHEMA)
    commit.coalesce(1).write.json(f"{out}/committed/{attempt_id}")
    return spark.createDataFrame(counts, INGEST_COUNTS_SCHEMA)


def latest_attempt(spark: SparkSession, out_dir: str) -> str:
    """Folder of the latest committed ingest attempt under ``out_dir``."""
    out = out_dir.rstrip("/")
    commits = spark.read.schema(COMMIT_SCHEMA).json(f"{out}/committed/*")
    latest = commits.orderBy(F.col("committed_at").desc()).limit(1).collect()
    if not latest:
        raise ValueError(f"no committed ingest under {out}")
    return f"{out}/attempts/{latest[0].attempt}"


def ingested_marketplace(spark: SparkSession, out_dir: str) -> Marketplace:
    """The typed tables of the latest committed ingest under ``out_dir``, as a bundle."""
    attempt = latest_attempt(spark, out_dir)
    return Marketplace(spark, frames={t: spark.read.parquet(f"{attempt}/tables/{t}")
                                      for t in TABLE_NAMES})


# The same result in SQL (DuckDB) for already typed input (Parquet), where only
# the null-key rule can fail.
INGEST_MARKETPLACE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, "
    f"CAST(count(*) FILTER (WHERE {' AND '.join(f'{c} IS NOT NULL' for c in REQUIRED_COLUMNS[t])})"
    f" AS BIGINT) AS rows_written, "
    f"CAST(count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in REQUIRED_COLUMNS[t])})"
    f" AS BIGINT) AS rows_quarantined FROM {t}"
    for t in TABLE_NAMES)
