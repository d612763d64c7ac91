"""Session settings the library relies on, and the shared work folder.

Dates and timestamps in the feeds hold UTC wall-clock values, so sessions run
in UTC.  JSON objects may legally repeat a key; the variant parser then keeps
the last value instead of rejecting the whole document.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

import loanstar

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Long documents: bound what one Arrow batch holds in a Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Streaming de-duplication keeps one key per landed file; RocksDB keeps it off the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session.

    Functions that run in Python workers are sent with the package's code in
    them, so the executors need not have the package installed.
    """
    cloudpickle.register_pickle_by_value(loanstar)
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def builder(master: str | None = None, app_name: str = "loanstar") -> SparkSession.Builder:
    """A session builder with the recommended settings (UI off)."""
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    for key, value in RECOMMENDED_CONF.items():
        b = b.config(key, value)
    return b


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Jobs write their published tables, quarantines and stream checkpoints
    below it, so every executor sees them and lineage can be cut by reading
    a written table back.  Where the setting is missing, a session that runs
    in one process gets a scratch folder; on a cluster, whose machines do not
    share local folders, the job is refused.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def job(run: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a function of (spark, folder, ...) as a job: it first applies the session settings."""

    @functools.wraps(run)
    def configured(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return run(configure(spark), *args, **kwargs)

    return configured


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job: <checkpoint root>/loanstar/<name>-<uuid>."""
    return f"{checkpoint_root(spark)}/loanstar/{name}-{uuid.uuid4().hex[:12]}"
