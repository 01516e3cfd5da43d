"""Small raw tables built in the tests: line tables and review rows from Python values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelake.schemas import REVIEW_COLUMNS, TEXT_LINES

REVIEW_FILE = "amazon_reviews_us_Video_v1_00_000.tsv"


def line_table(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """(file_name, line_no, line) rows, line numbers from 1 in list order."""
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, TEXT_LINES)


def review_table(spark: SparkSession, reviews: list[dict], file_name: str = REVIEW_FILE) -> DataFrame:
    """Review rows with file_name and line_no; unspecified columns are NULL."""
    schema = "file_name string, line_no bigint, " + ", ".join(f"{c} string" for c in REVIEW_COLUMNS)
    rows = [(file_name, i + 2, *[r.get(c) for c in REVIEW_COLUMNS]) for i, r in enumerate(reviews)]
    return spark.createDataFrame(rows, schema)


# The invented sample catalog, block ratings and reviews used for the golden answers.
GOLDEN_TITLES = ["1,2003,Alpha", "2,2003,Beta, the Sequel", "3,1999,Gamma", "4,NULL,Delta"]
GOLDEN_BLOCKS = [
    "1:",
    "10,3,2005-09-06",
    "11,5,2005-12-31",
    "2:",
    "10,4,2005-12-31",
    "12,5,2005-01-11",
    "3:",
    "10,2,2005-11-01",
    "4:",
]
GOLDEN_REVIEWS = [
    {"customer_id": "20", "product_id": "A1", "product_title": "Alpha [VHS]", "star_rating": "5", "review_date": "2015-08-31"},
    {"customer_id": "21", "product_id": "A1", "product_title": "Alpha [VHS]", "star_rating": "4", "review_date": "2015-08-31"},
    {"customer_id": "20", "product_id": "A2", "product_title": "Alpha [DVD] (2004)", "star_rating": "3", "review_date": "2014-01-01"},
    {"customer_id": "20", "product_id": "A3", "product_title": "Omega's End", "star_rating": "4", "review_date": "2015-08-31"},
    {"customer_id": "22", "product_id": "3", "product_title": "Zeta", "star_rating": "5", "review_date": "2010-05-05"},
]
