"""Session settings and shared output folders.

The caller owns the ``SparkSession``.  :data:`RECOMMENDED_CONF` lists the
settings the queries are designed around: adaptive execution re-plans joins
from measured shuffle sizes (turning a join into a broadcast only when the
side really is small) and splits skewed join partitions, which is how the
library copes with hot keys such as a city holding a large share of buyers.

Jobs that write tables (reports, ingest, streaming sinks, the classifier job)
put their output under the folder the cluster names in
``spark.checkpoint.dir`` unless the caller passes a folder explicitly, so
every executor sees the same shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings of :data:`RECOMMENDED_CONF` on ``spark``."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises ``RuntimeError`` when the session names none, because a
    machine-local fallback would silently break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; pass an explicit output folder "
            "or configure a shared checkpoint folder for the cluster")
    return root.rstrip("/")


def stable_folder(spark: SparkSession, name: str) -> str:
    """A folder under the shared root that keeps its name across runs."""
    return f"{shared_root(spark)}/marketlens/{name}"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared root for one run."""
    return f"{shared_root(spark)}/marketlens/{name}-{uuid.uuid4().hex}"
