"""Tables that are replaced whole and never half: versioned folders with one switch.

A table is a folder of versions. A new version is written into a folder of its own. Creating an
empty file whose name holds the version's number and folder is the switch: before it readers
find the old version, after it the new one. A run that dies earlier leaves a folder that nobody
reads. Old versions stay, so a reader that began before the switch can finish; removing them
later is up to the table's owner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelake.sources.sinks import new_version_path

SWITCHES = "_versions"


def _switches(spark: SparkSession, base: str) -> tuple[object, object, list[str]]:
    """The file system, the folder of switches and their names in order."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{SWITCHES}")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []
    return files, folder, names


def replace_table(base: str, *parts: DataFrame, partition_by: Sequence[str] = ()) -> str:
    """Replaces the table at `base` by the rows of all `parts` and returns the new version's folder.

    Parts are written one after another. If one fails, the error is raised and readers keep the
    old version. Of two runs that replace a table at once, the later switch fails.
    """
    spark = parts[0].sparkSession
    files, folder, before = _switches(spark, base)
    path = new_version_path(base)
    for part in parts:
        part.write.mode("append").partitionBy(*partition_by).parquet(path)
    number = int(before[-1].split("-")[0]) + 1 if before else 1
    _, _, now = _switches(spark, base)
    if now != before:
        raise RuntimeError(f"{base} was replaced by another run meanwhile")
    files.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{number:012d}-{path.rsplit('/', 1)[-1]}"), False).close()
    return path


def current_version(spark: SparkSession, base: str) -> str | None:
    """The folder of the version that readers find now, None before the first one."""
    names = _switches(spark, base)[2]
    return f"{base.rstrip('/')}/{names[-1].split('-', 1)[1]}" if names else None


def read_current(spark: SparkSession, base: str) -> DataFrame:
    """The current version of the table at `base`."""
    path = current_version(spark, base)
    if path is None:
        raise FileNotFoundError(f"{base} has no complete version")
    return spark.read.parquet(path)
