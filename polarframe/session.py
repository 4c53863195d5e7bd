"""Session settings, table access and scratch locations.

Jobs that write (subsets, CSV exports, streaming checkpoints) put their output
under the shared folder named by ``spark.checkpoint.dir``. On a cluster that
setting must point at storage every executor can reach; only a local-mode
session without it gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit every job here: UTC wall-clock times, adaptive execution
# (runtime partition coalescing, skew-join splitting, broadcast conversion).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "polarframe", **conf) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """One stored table, ``<data_dir>/<name>.parquet``, optionally with an explicit schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Taken from ``spark.checkpoint.dir``. A local-mode session without it gets a
    new temporary folder, recorded in the session so later jobs reuse it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage before running jobs that write"
            )
        root = tempfile.mkdtemp(prefix="polarframe-")
        spark.conf.set("spark.checkpoint.dir", root)
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/polarframe-runs/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table once and read it back.

    Used where several outputs or passes consume the same expensive input:
    they read the stored table instead of recomputing its lineage, and a lost
    executor costs a re-read rather than a recomputation.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
