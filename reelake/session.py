"""Session settings and the shared scratch folder for written intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of this library is written for: adaptive execution re-plans joins and
# partition counts from runtime sizes (coalescing towards 256 MB partitions) and splits skewed
# join partitions (one product can own a tenth of all ratings); UTC keeps dates stable; ANSI
# mode stays on.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown.stringPredicate": "true",
}


def build_session(master: str | None = None, app_name: str = "reelake", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; `conf` adds or overrides settings."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder: `spark.checkpoint.dir`, or the SparkContext's; else None."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir() or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir` (or set on the SparkContext).

    Written intermediate tables and streaming checkpoints live there, never in a
    machine-local temporary folder, so they survive the loss of an executor. Where no
    checkpoint folder is set, they go below the session's warehouse folder.
    """
    root = checkpoint_dir(spark) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate"
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/reelake/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet to a fresh shared folder and read back.

    This cuts the lineage, so that a lost executor costs one stage and not the whole job, and
    fixes values that a second run might order differently.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
