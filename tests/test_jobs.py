"""Batch jobs write bronze, silver and star tables that equal the lazy plans; reruns are stable."""

from __future__ import annotations

import collections
import os

from pyspark.sql import DataFrameWriter

from reelake.plans import jobs
from reelake.plans.lake import Lake, RawTables
from reelake.plans.star import Star
from reelake.schemas import REVIEW_COLUMNS
from tests.builders import GOLDEN_BLOCKS, GOLDEN_REVIEWS, GOLDEN_TITLES, line_table, review_table


def bag(df, cols=None):
    return collections.Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_jobs_end_to_end(spark, sf_small, scratch):
    lake = Lake.read(spark, sf_small)
    b = f"{scratch}/bronze"
    jobs.ingest_catalog(lake.raw.title_lines, f"{b}/catalog", f"{b}/catalog_rejects")
    jobs.ingest_block_ratings(lake.raw.rating_lines, f"{b}/blocks", f"{b}/block_rejects", chunk_lines=64)
    jobs.ingest_reviews(lake.bronze_reviews, f"{b}/reviews")
    rd = spark.read.parquet
    assert bag(rd(f"{b}/blocks")) == bag(lake.bronze_block_ratings)
    assert bag(rd(f"{b}/block_rejects")) == bag(lake.block_rejects)
    ids = [r.product_id for r in rd(f"{b}/blocks").collect()]
    assert ids == sorted(ids)

    s = f"{scratch}/silver"
    jobs.build_silver(spark, f"{b}/catalog", f"{b}/blocks", f"{b}/reviews", f"{s}/movies", f"{s}/ratings")
    movies, ratings = rd(f"{s}/movies"), rd(f"{s}/ratings")
    assert bag(movies) == bag(lake.movies)
    assert bag(ratings, lake.ratings.columns) == bag(lake.ratings)
    assert rd(f"{b}/reviews").columns == REVIEW_COLUMNS

    star = Star.read(spark, sf_small)
    out = f"{scratch}/star"
    first = jobs.load_star(
        spark, movies, ratings, f"{sf_small}/product_dim_snapshot.parquet", f"{sf_small}/time_dim_snapshot.parquet", out
    )
    product = rd(first.product_dim)
    assert product.count() == star.product_dim.count()
    assert rd(first.time_dim).count() == 7670
    fact_rows = rd(first.rating_fact).count()
    assert fact_rows + rd(first.unmatched).count() == ratings.count()

    second = jobs.load_star(spark, movies, ratings, first.product_dim, first.time_dim, out)
    assert second.product_dim != first.product_dim
    assert bag(rd(second.product_dim)) == bag(product)
    assert rd(second.rating_fact).count() == fact_rows

    jobs.load_star(spark, movies, ratings, first.product_dim, first.time_dim, out, fact_mode="append")
    assert rd(f"{out}/rating_fact").count() == 2 * fact_rows


def test_ratings_are_stored_by_company_without_being_sorted(spark, scratch, monkeypatch):
    raw = RawTables(line_table(spark, {"t.csv": GOLDEN_TITLES}), line_table(spark, {"b.txt": GOLDEN_BLOCKS}), review_table(spark, GOLDEN_REVIEWS))
    sorted_by = []
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda writer, *columns: sorted_by.append(columns) or writer)
    stored = Lake(raw, materialize_root=scratch).ratings
    assert not sorted_by
    assert {"company=Amazon", "company=Netflix"} <= set(os.listdir(f"{scratch}/ratings"))
    assert bag(stored) == bag(Lake(raw).ratings)
