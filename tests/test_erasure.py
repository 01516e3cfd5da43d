"""Erased customers are gone from every table, and rebuilding from the raw lines keeps them out."""

from __future__ import annotations

import collections

from reelake.plans import erasure as E
from reelake.plans.lake import AMAZON, NETFLIX, Lake, RawTables
from tests.builders import GOLDEN_REVIEWS, REVIEW_FILE, line_table, review_table


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_erased_from_every_table(spark, scratch):
    # Made-up ratings: customer 20 of each company, and lines that the parser rejects.
    lines = ["20,1,2005-01-01", "1:", "20,3,2005-09-06", " 020 ,5,2005-12-31", "20", "21,4,2005-12-31", "20:", "x20,1,2005-01-01", "", None]
    elsewhere = review_table(spark, GOLDEN_REVIEWS[:1], "amazon_reviews_us_Books_v1_00.tsv")
    reviews = review_table(spark, GOLDEN_REVIEWS, REVIEW_FILE).unionByName(elsewhere)
    raw = RawTables(line_table(spark, {}), line_table(spark, {"ratings.txt": lines}), reviews)
    lake = Lake(raw)
    products = spark.createDataFrame([(1, "Netflix"), (2, "Amazon")], "surrogate_key bigint, company string")
    fact = spark.createDataFrame(
        [(1, 7, 20, 3), (2, 7, 20, 5), (2, 7, None, 5), (9, 7, 20, 1)],
        "product_surrogate_key bigint, time_surrogate_key bigint, customer_id bigint, star_rating int",
    )

    def tables(lake, fact):
        return [
            E.raw_rating_lines(lake.raw.rating_lines),
            E.raw_review_rows(lake.raw.review_rows),
            E.bronze_table("rating_netflix", lake.bronze_block_ratings, NETFLIX),
            E.bronze_table("rating_amazon", lake.bronze_reviews, AMAZON),
            E.silver_ratings(lake.ratings),
            E.rating_facts(fact, products),
        ]

    asked = spark.createDataFrame([("Netflix", 20), ("Netflix", 20), ("Netflix", None), ("Amazon", 21), ("Amazon", 99)], "company string, customer_id bigint")
    found = {r.table_name: (r.removed_rows, r.kept_rows) for r in E.erase_customers(spark, tables(lake, fact), asked, f"{scratch}/new").collect()}
    assert found == {
        "rating_lines": (4, 6),
        "review_rows": (1, 5),
        "rating_netflix": (2, 2),
        "rating_amazon": (1, 4),
        "rating": (3, 6),
        "rating_fact": (1, 3),
    }

    rd = lambda name: spark.read.parquet(f"{scratch}/new/{name}")
    rebuilt = Lake(RawTables(raw.title_lines, rd("staging/rating_lines"), rd("staging/review_rows")))
    assert bag(rebuilt.ratings) == bag(rd("silver/rating"))
    assert rd("gold/rating_fact").columns == fact.columns
    again = E.erase_customers(spark, tables(rebuilt, rd("gold/rating_fact")), asked, f"{scratch}/again")
    assert [r.removed_rows for r in again.collect()] == [0] * 6
    assert bag(lake.raw.rating_lines) == bag(line_table(spark, {"ratings.txt": lines}))
