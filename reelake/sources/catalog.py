"""Headerless catalog CSV: `product_id,year,title`, the title being everything after the second comma."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelake.functions.text import digits_to_int, strip_blanks


def _split_catalog(lines: DataFrame) -> DataFrame:
    s = strip_blanks("line")
    parts = F.split(s, ",", 3)
    return lines.select("file_name", "line_no", "line", s.alias("_s"), parts.alias("_f")).where(F.col("_s") != "")


def parse_catalog(lines: DataFrame) -> DataFrame:
    """Bronze catalog rows (product_id, year, title) from (file_name, line_no, line) rows.

    A standard CSV reader cuts a title holding commas to the width of the first row, so the
    line is split at its first two commas only. Lines are stripped of surrounding blanks;
    empty lines are skipped; lines with fewer than two commas are left to
    `catalog_rejects`. A year that is not all ASCII digits becomes NULL. Repeated lines give
    repeated rows.
    """
    x = _split_catalog(lines).where(F.size("_f") == 3)
    return x.select(
        strip_blanks(F.col("_f")[0]).alias("product_id"),
        digits_to_int(F.col("_f")[1]).alias("year"),
        F.col("_f")[2].alias("title"),
    )


def catalog_rejects(lines: DataFrame) -> DataFrame:
    """Non-empty catalog lines without an id, a year and a title field, with reason 'field_count'."""
    x = _split_catalog(lines).where(F.size("_f") < 3)
    return x.select("file_name", "line_no", "line", F.lit("field_count").alias("reason"))
