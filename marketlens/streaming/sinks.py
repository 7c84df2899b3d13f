"""Feeds and sinks for the streaming queries.

Update-mode results (running counts) are landed as a *changelog*: each
micro-batch writes the rows it updated into a new folder
``<out>/changelog/batch_id=<n>/attempt=<id>`` and then a record of that
attempt.  A batch retried after a failure writes another attempt, whose rows
may differ if a table joined to the stream has changed meanwhile; only the
latest recorded attempt of a batch is read, and nothing written is ever
replaced.  The current result is, for each key, the row of the highest batch
id (:func:`latest_rows`), which makes the sink exactly-once together with the
query's checkpoint.
:func:`compact_changelog` writes the current rows as a snapshot (with a
commit record); later reads take the newest committed snapshot plus only the
batches after it, so reading stays cheap however long the stream runs.
Nothing is deleted.

Append-only results use Spark's file sink, which is exactly-once through its
own commit log.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.session import fresh_folder


@contextmanager
def stored_by_key(side: DataFrame, key: str) -> Iterator[DataFrame]:
    """The static side of a stream's inner join, stored in buckets of the join key.

    Micro-batches then shuffle only their own rows to it.  Rows without a key
    match nothing and are left out.  The data lie in the shared folder; the
    session's catalog holds a table name for them until the block ends.
    """
    spark = side.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"marketlens_{uuid.uuid4().hex}"
    (side.where(F.col(key).isNotNull()).repartition(buckets, key)
     .write.bucketBy(buckets, key).sortBy(key).format("parquet")
     .option("path", fresh_folder(spark, "join_side")).saveAsTable(name))
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def read_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table as a stream, older files first.

    However old a file is when it arrives, it is read: Spark would skip one
    dated more than a week before the newest file it has seen.
    ``path`` is a folder of files, or a single file (read through a glob that
    matches only it, since a file stream source lists folders).
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet"):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def run_changelog(query: DataFrame, out_dir: str, name: str = "changelog") -> StreamingQuery:
    """Start ``query`` in update mode, landing each batch in the changelog; process
    everything available and stop."""
    target = f"{out_dir.rstrip('/')}/{name}"

    def land(batch: DataFrame, batch_id: int) -> None:
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        batch.write.parquet(f"{target}/batch_id={batch_id}/attempt={attempt}")
        record = batch.sparkSession.createDataFrame([(batch_id, attempt)], LANDED_RECORD)
        record.coalesce(1).write.json(f"{target}_landed/{batch_id}-{attempt}")

    q = (query.writeStream.outputMode("update").foreachBatch(land)
         .option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


LANDED_RECORD = "batch_id bigint, attempt string"
SNAPSHOT_RECORD = "upto bigint, attempt string"


def _newest_snapshot(spark: SparkSession, out: str):
    try:
        records = spark.read.schema(SNAPSHOT_RECORD).json(f"{out}/snapshots/_committed/*")
    except AnalysisException:
        return None
    newest = records.orderBy(F.col("upto").desc()).limit(1).collect()
    return newest[0] if newest else None


def latest_rows(spark: SparkSession, out_dir: str, keys: Sequence[str],
                values: Sequence[str], schema: str, name: str = "changelog") -> DataFrame:
    """Current result of a changelog: per key, the values of the highest batch id."""
    out = out_dir.rstrip("/")
    columns = [*keys, *values, "batch_id"]
    try:
        landed = spark.read.schema(LANDED_RECORD).json(f"{out}/{name}_landed/*")
        valid = landed.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
        log = (spark.read.parquet(f"{out}/{name}").join(valid, ["batch_id", "attempt"])
               .select(*columns))
    except AnalysisException:
        log = None
    snapshot = _newest_snapshot(spark, out)
    if snapshot is not None:
        folder = f"{out}/snapshots/upto={snapshot.upto}/attempt={snapshot.attempt}"
        base = (spark.read.parquet(folder)
                .withColumn("batch_id", F.lit(snapshot.upto).cast("bigint")).select(*columns))
        log = base if log is None else base.unionByName(
            log.where(F.col("batch_id") > F.lit(snapshot.upto)))
    if log is None:
        return spark.createDataFrame([], schema)
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact_changelog(spark: SparkSession, out_dir: str, keys: Sequence[str],
                      values: Sequence[str], schema: str, name: str = "changelog") -> int:
    """Write the current rows as a snapshot; return the last batch id it covers.

    The snapshot goes to a new folder and is committed by a record written
    after it, so a reader never sees a half-written snapshot.
    """
    out = out_dir.rstrip("/")
    landed = spark.read.schema(LANDED_RECORD).json(f"{out}/{name}_landed/*")
    upto = landed.agg(F.max("batch_id")).collect()[0][0]
    if upto is None:
        return -1
    attempt = uuid.uuid4().hex
    rows = latest_rows(spark, out, keys, values, schema, name)
    rows.write.parquet(f"{out}/snapshots/upto={upto}/attempt={attempt}")
    record = spark.createDataFrame([(int(upto), attempt)], SNAPSHOT_RECORD)
    record.coalesce(1).write.json(f"{out}/snapshots/_committed/{upto}-{attempt}")
    return int(upto)


def run_append(query: DataFrame, out_dir: str, name: str = "sink") -> StreamingQuery:
    """Start ``query`` in append mode into a Parquet file sink; process everything
    available and stop."""
    q = (query.writeStream.outputMode("append").format("parquet")
         .option("path", f"{out_dir.rstrip('/')}/{name}")
         .option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q
