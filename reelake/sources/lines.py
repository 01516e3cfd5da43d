"""Raw text files as (file_name, line_no, line) rows, numbered without one task per file.

Spark's text source splits a large file across tasks and does not keep line numbers. Each
split is read in order, so a line's position is (its split's start offset, its rank inside the
split). Ranks come from `monotonically_increasing_id`, which is consecutive within a task; a
small per-split summary (start, first id, line count) turns ranks into line numbers, and the
id is never used to join two independently computed branches.

The summary has one row of four longs per split; its join with the lines is left to adaptive
execution.

Files are told apart by their full path (`file_path`), since delivery folders repeat file
names; `file_name` is for display.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def name_glob(fragments: Sequence[str]) -> str:
    """A `pathGlobFilter` keeping file names that contain any of `fragments`."""
    if not fragments:
        return "*"
    if len(fragments) == 1:
        return f"*{fragments[0]}*"
    return "*{" + ",".join(fragments) + "}*"


def read_text_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    fragments: Sequence[str] = (),
    allow_empty: bool = False,
) -> DataFrame:
    """Every line of the matching files as (file_name, line_no, line, file_path), line_no from 1.

    Lines end at '\\n' only, so a carriage return stays part of the line. `fragments`
    selects files by name before anything is read. An empty match is an error unless
    `allow_empty`.
    """
    from reelake.schemas import TEXT_LINES

    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.option("lineSep", "\n").option("pathGlobFilter", name_glob(fragments))
    try:
        raw = reader.text(paths)
    except Exception as exc:  # Spark reports a path that matches nothing as an analysis error
        if allow_empty and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], TEXT_LINES).withColumn("file_path", F.lit(None).cast("string"))
        raise
    if not allow_empty and not raw.inputFiles():
        raise FileNotFoundError(f"no file matches {paths} with name fragments {list(fragments)}")
    scan = raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    return number_lines(scan)


def number_lines(scan: DataFrame) -> DataFrame:
    """(file_name, line_no, line, file_path) from lines in the order of their splits.

    `scan` has file_name, _path, _split (the split's start in its file), _pos (ids that are
    consecutive within a split) and line.
    """
    splits = scan.groupBy("_path", "_split").agg(F.min("_pos").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = scan.join(splits.select("_path", "_split", "_first", "_offset"), ["_path", "_split"])
    return numbered.select(
        "file_name",
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
        F.col("_path").alias("file_path"),
    )
