"""Batch jobs that read raw inputs and write the bronze, silver and star tables.

Each job writes whole tables: bronze and silver are replaced on every run, the rating fact is
rebuilt by default, and each new dimension snapshot goes to a new folder so that a job never
overwrites the table it is reading. Dimensions are written and read back before the fact is
loaded, so the fact uses exactly the stored surrogate keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelake.plans.lake import RawTables, conform_movies, conform_ratings, write_by_company
from reelake.plans.warehouse import (
    build_calendar,
    load_rating_fact,
    load_time_dimension,
    rating_fact_unmatched,
    upsert_product_dimension,
)
from reelake.sources.blocks import (
    DEFAULT_CHUNK_LINES,
    block_ratings,
    block_rejects,
    delivery_folder,
    parsed_lines,
    tag_block_lines,
)
from reelake.sources.catalog import catalog_rejects, parse_catalog
from reelake.sources.lines import read_text_lines
from reelake.sources.reviews import select_review_rows
from reelake.session import written
from reelake.schemas import BRONZE_BLOCK_RATINGS
from reelake.sources.sinks import new_version_path, write_parquet


def ingest_catalog(lines: DataFrame, bronze_path: str, rejects_path: str) -> None:
    """Parse catalog CSV lines into the bronze catalog; write rejected lines with their reason."""
    write_parquet(parse_catalog(lines), bronze_path)
    write_parquet(catalog_rejects(lines), rejects_path)


def ingest_block_ratings(
    lines: DataFrame, bronze_path: str, rejects_path: str, chunk_lines: int = DEFAULT_CHUNK_LINES
) -> None:
    """Flatten block rating lines into bronze ratings sorted by product id; write rejects.

    The sort key extends past product_id so range partitioning can split a product that owns
    a large share of all ratings over several output files. The parsed lines are written to
    shared storage first, so the files are parsed once; only rejected ones keep their text. Lines
    of text files are written too, as numbering them takes a pass of its own.
    """
    if "file_path" in lines.columns:
        lines = written(lines, "numbered-lines")
    parsed = written(parsed_lines(tag_block_lines(lines, chunk_lines)), "parsed-lines")
    ratings = parsed.where("reason IS NULL").select(*BRONZE_BLOCK_RATINGS.names)
    write_parquet(ratings.orderBy("product_id", "customer_id", "review_date", "star_rating"), bronze_path)
    write_parquet(parsed.where("reason IS NOT NULL").select("file_name", "line_no", "line", "reason"), rejects_path)


def ingest_rating_files(
    spark: SparkSession, paths: str | Sequence[str], bronze_path: str, rejects_path: str, allow_empty: bool = False
) -> DataFrame:
    """Block rating files of many delivery folders, each rating with its folder and line number.

    File names may repeat between folders. Ratings and rejected lines are written; the ratings
    are returned as written. It is an error if no file matches, unless `allow_empty`.
    """
    lines = written(read_text_lines(spark, paths, allow_empty=allow_empty), "numbered-lines")
    tagged = written(tag_block_lines(lines), "tagged-lines")
    delivery = delivery_folder(F.col("source")).alias("delivery")
    write_parquet(block_ratings(tagged, delivery, "line_no"), bronze_path)
    write_parquet(block_rejects(tagged, delivery), rejects_path)
    return spark.read.parquet(bronze_path)


def ingest_reviews(reviews: DataFrame, bronze_path: str) -> None:
    """Write the selected review rows, all columns as text, as the bronze review table."""
    write_parquet(reviews, bronze_path)


def build_silver(
    spark: SparkSession,
    bronze_catalog_path: str,
    bronze_block_path: str,
    bronze_reviews_path: str,
    movies_path: str,
    ratings_path: str,
    partition_ratings_by_company: bool = True,
) -> None:
    """Conform the bronze tables into silver `movies` and `ratings`."""
    rd = spark.read.parquet
    catalog, blocks, reviews = rd(bronze_catalog_path), rd(bronze_block_path), rd(bronze_reviews_path)
    write_parquet(conform_movies(catalog, reviews), movies_path)
    write = write_by_company if partition_ratings_by_company else write_parquet
    write(conform_ratings(blocks, reviews), ratings_path)


@dataclass
class StarPaths:
    """Where one star load wrote its tables."""

    product_dim: str
    time_dim: str
    rating_fact: str
    unmatched: str


def load_star(
    spark: SparkSession,
    movies: DataFrame,
    ratings: DataFrame,
    product_snapshot_path: str,
    time_snapshot_path: str,
    out_root: str,
    fact_mode: str = "overwrite",
) -> StarPaths:
    """Load both dimensions, then the rating fact and its unmatched ratings.

    New dimension snapshots are written under `out_root/product_dim/` and
    `out_root/time_dim/` in fresh folders and read back; the fact is rebuilt
    (`fact_mode='overwrite'`) or added to (`'append'`) at `out_root/rating_fact`, and the
    ratings that match no dimension row go to `out_root/rating_fact_unmatched`.
    """
    root = out_root.rstrip("/")
    rd = spark.read.parquet
    product_path = new_version_path(f"{root}/product_dim")
    time_path = new_version_path(f"{root}/time_dim")
    if product_path == product_snapshot_path or time_path == time_snapshot_path:
        raise ValueError("a new snapshot must not overwrite the snapshot being read")
    write_parquet(upsert_product_dimension(movies, rd(product_snapshot_path)), product_path)
    write_parquet(load_time_dimension(build_calendar(spark), rd(time_snapshot_path)), time_path)
    p, t = rd(product_path), rd(time_path)
    fact_path, unmatched_path = f"{root}/rating_fact", f"{root}/rating_fact_unmatched"
    write_parquet(load_rating_fact(ratings, p, t), fact_path, mode=fact_mode)
    write_parquet(rating_fact_unmatched(ratings, p, t), unmatched_path, mode=fact_mode)
    return StarPaths(product_path, time_path, fact_path, unmatched_path)


def refresh_warehouse(
    spark: SparkSession, raw: RawTables, product_snapshot_path: str, time_snapshot_path: str, out_root: str
) -> DataFrame:
    """Write all bronze, silver and star tables below `out_root`; report what each one holds.

    One row per table: layer, table_name, row_count and rejected_rows, the lines or ratings
    set aside for it, which are written with their reason. Counts come from the written
    tables. `out_root` must not hold the snapshots that the run reads.
    """
    root = out_root.rstrip("/")
    at = {name: f"{root}/{name}" for name in ("movies_netflix", "rating_amazon", "rating_netflix", "movies", "rating", "dim_tempo")}
    rejects = {name: f"{root}/rejects/{name}" for name in ("movies_netflix", "rating_netflix")}
    ingest_catalog(raw.title_lines, at["movies_netflix"], rejects["movies_netflix"])
    ingest_reviews(select_review_rows(raw.review_rows), at["rating_amazon"])
    ingest_block_ratings(raw.rating_lines, at["rating_netflix"], rejects["rating_netflix"])
    build_silver(
        spark, at["movies_netflix"], at["rating_netflix"], at["rating_amazon"], at["movies"], at["rating"],
        partition_ratings_by_company=False,
    )
    write_parquet(build_calendar(spark), at["dim_tempo"])
    rd = spark.read.parquet
    star = load_star(spark, rd(at["movies"]), rd(at["rating"]), product_snapshot_path, time_snapshot_path, root)
    at |= {"product_dim": star.product_dim, "time_dim": star.time_dim, "rating_fact": star.rating_fact}
    rejects["rating_fact"] = star.unmatched
    layers = ["bronze"] * 3 + ["silver"] * 3 + ["gold"] * 3
    rows = [
        (layer, name, rd(path).count(), rd(rejects[name]).count() if name in rejects else 0)
        for layer, (name, path) in zip(layers, at.items())
    ]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint, rejected_rows bigint")
