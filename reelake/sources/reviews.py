"""Review TSV files: a header line, then one review per line, every field kept as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelake.schemas import REVIEW_COLUMNS
from reelake.sources.lines import read_text_lines

# File-name fragments of the three video categories that belong to the lake.
VIDEO_FRAGMENTS = ("Video_v1_00", "Video_DVD_v1_00", "Digital_Video_Download_v1_00")


def split_review_lines(lines: DataFrame, keep_position: bool = False) -> DataFrame:
    """Review rows from numbered TSV lines: line 1 of each file (the header) is dropped.

    A line is split on tabs only; there is no quoting, so a leading '"' is an ordinary
    character and later columns stay in place. Empty fields stay empty strings, fields are
    not trimmed, and only a carriage return ending the line is removed. Missing trailing
    fields are NULL.
    """
    body = F.regexp_replace(F.col("line"), "\r$", "")
    parts = F.split(body, "\t", -1)
    rows = lines.where(F.col("line_no") > 1)
    lead = ["file_name", "line_no"] if keep_position else []
    return rows.select(*lead, *[F.get(parts, i).alias(c) for i, c in enumerate(REVIEW_COLUMNS)])


def read_review_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    fragments: Sequence[str] = VIDEO_FRAGMENTS,
    allow_empty: bool = False,
) -> DataFrame:
    """Read review TSV files whose name holds one of `fragments` as 15 text columns.

    Files of other categories are never opened (a path glob filter). See
    `split_review_lines` for how a line becomes a row.
    """
    return split_review_lines(read_text_lines(spark, paths, fragments, allow_empty=allow_empty))


def read_review_rows(
    spark: SparkSession,
    paths: str | Sequence[str],
    fragments: Sequence[str] = VIDEO_FRAGMENTS,
    allow_empty: bool = False,
) -> DataFrame:
    """Like `read_review_files`, with each row's file_name and line_no in front."""
    lines = read_text_lines(spark, paths, fragments, allow_empty=allow_empty)
    return split_review_lines(lines, keep_position=True)


def select_review_rows(rows: DataFrame, fragments: Sequence[str] = VIDEO_FRAGMENTS, keep_position: bool = False) -> DataFrame:
    """Review rows already split into columns, kept when their file_name holds a fragment.

    The name test is a plain predicate on file_name, so it reaches the Parquet scan. With
    `keep_position`, file_name and line_no stay in front.
    """
    keep = F.lit(False)
    for frag in fragments:
        keep = keep | F.col("file_name").contains(frag)
    return rows.where(keep).select(*(["file_name", "line_no"] if keep_position else []), *REVIEW_COLUMNS)
