"""Spark session settings the jobs expect, and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# partition coalescing and skew-join splitting), Arrow batches for the few
# Python steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def build_session(master: str = "local[*]", app: str = "reelscope", **conf: str) -> SparkSession:
    """A session with the settings above; extra settings override them."""
    b = SparkSession.builder.master(master).appName(app)
    for k, v in {**DEFAULT_CONF, "spark.ui.enabled": "false", **conf}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir`` when set.  Only when it is
    unset and the session runs in one local process, a fresh temporary folder
    is made and set as the checkpoint folder; on a cluster a machine-local
    folder would be invisible to the executors, so an unset folder is an error.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        jd = spark.sparkContext._jsc.sc().getCheckpointDir()
        d = jd.get() if jd.isDefined() else None
    if not d:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        d = tempfile.mkdtemp(prefix="reelscope-")
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return d.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the work folder."""
    base = work_dir(spark)
    return f"{base}/{name}-{os.getpid()}-{os.urandom(4).hex()}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once to the work folder and return it as read from there.

    Cuts the lineage: later steps neither repeat the work nor depend on the
    executors that did it.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
