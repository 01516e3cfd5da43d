"""Declared schemas of every table in the lake and the star. No reader infers types."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, D = StringType(), LongType(), IntegerType(), DateType()

# Raw text, one row per physical line.
TEXT_LINES = _s(("file_name", S), ("line_no", L), ("line", S))

# The review TSV columns in header order, all text.
REVIEW_COLUMNS = [
    "marketplace",
    "customer_id",
    "review_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
]
BRONZE_REVIEWS = _s(*[(c, S) for c in REVIEW_COLUMNS])

BRONZE_CATALOG = _s(("product_id", S), ("year", I), ("title", S))
BRONZE_BLOCK_RATINGS = _s(("product_id", S), ("customer_id", S), ("star_rating", S), ("review_date", S))
REJECTS = _s(("file_name", S), ("line_no", L), ("line", S), ("reason", S))

MOVIES = _s(("product_id", S), ("year_released", I), ("title", S), ("company", S))
RATINGS = _s(("product_id", S), ("customer_id", L), ("star_rating", I), ("review_date", D), ("company", S))

PRODUCT_DIM = _s(("surrogate_key", L), ("product_id", S), ("year_released", I), ("title", S), ("company", S))
TIME_DIM = _s(
    ("surrogate_key", L),
    ("calendar_date", D),
    ("month", I),
    ("year", I),
    ("day_of_month", I),
    ("day_of_week", I),
    ("quarter", I),
    ("day_abbr", S),
    ("day_name", S),
    ("month_abbr", S),
    ("month_name", S),
    ("half_year", I),
)
RATING_FACT = _s(("product_surrogate_key", L), ("time_surrogate_key", L), ("customer_id", L), ("star_rating", I))

# Ratings by reviewer, day and product, and the sessions made from them.
RATED_DAYS = _s(("company", S), ("customer_id", L), ("review_date", D), ("product_id", S), ("n", L))
REVIEWER_SESSIONS = _s(
    ("company", S), ("customer_id", L), ("session_start", D), ("session_end", D), ("rating_count", L), ("products_rated", L)
)
