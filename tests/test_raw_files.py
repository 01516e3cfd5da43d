"""The lake built from raw files equals the lake built from the same lines as tables."""

from __future__ import annotations

import collections
import os

from reelake.plans import questions as q
from reelake.plans.lake import Lake, RawTables
from reelake.schemas import REVIEW_COLUMNS
from tests.builders import GOLDEN_BLOCKS, GOLDEN_REVIEWS, GOLDEN_TITLES, REVIEW_FILE, line_table, review_table


def _write(path, lines):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_raw_files_and_line_tables_agree(spark, scratch):
    os.makedirs(f"{scratch}/netflix")
    os.makedirs(f"{scratch}/amazon")
    _write(f"{scratch}/netflix/movie_titles.csv", GOLDEN_TITLES)
    _write(f"{scratch}/netflix/combined_data_1.txt", GOLDEN_BLOCKS)
    header = "\t".join(REVIEW_COLUMNS)
    rows = ["\t".join(r.get(c) or "" for c in REVIEW_COLUMNS) for r in GOLDEN_REVIEWS]
    _write(f"{scratch}/amazon/{REVIEW_FILE}", [header, *rows])
    _write(f"{scratch}/amazon/amazon_reviews_us_Books_v1_00_000.tsv", [header, *rows])

    from_files = Lake(
        RawTables.from_files(
            spark,
            f"{scratch}/netflix/movie_titles*.csv",
            f"{scratch}/netflix/combined_data_*.txt",
            f"{scratch}/amazon/",
        )
    )
    reviews = [{c: (r.get(c) or "") for c in REVIEW_COLUMNS} for r in GOLDEN_REVIEWS]
    from_tables = Lake(
        RawTables(
            line_table(spark, {"movie_titles.csv": GOLDEN_TITLES}),
            line_table(spark, {"combined_data_1.txt": GOLDEN_BLOCKS}),
            review_table(spark, reviews),
        )
    )
    assert bag(from_files.movies) == bag(from_tables.movies)
    assert bag(from_files.ratings) == bag(from_tables.ratings)
    assert bag(from_files.bronze_reviews) == bag(from_tables.bronze_reviews)
    got = q.most_rated_titles(from_files.movies, from_files.ratings, q.LAKE_KEY)
    assert bag(got) == bag(q.most_rated_titles(from_tables.movies, from_tables.ratings, q.LAKE_KEY))
