"""Every job and question as a function of (spark, folder) over a folder of raw tables.

The folder holds the raw line tables (`title_lines`, `rating_lines`, `review_rows`) and the
stored dimension snapshots (`product_dim_snapshot`, `time_dim_snapshot`) as Parquet. Each
function builds the lake and, where needed, the star schema lazily from them and returns the
answer as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelake.session import checkpoint_dir, scratch_path, written

from reelake.plans import affinity, audience, erasure, fans, history, jobs, matching, rings, search, sessions, strictness, trends
from reelake.plans import questions as q
from reelake.plans import reports as r
from reelake.plans import warehouse as wh
from reelake.plans.lake import AMAZON, NETFLIX, Lake, RawTables
from reelake.plans.star import Star
from reelake.sources.reviews import select_review_rows
from reelake.sources.sync_script import product_sync_statements, write_sync_script

RAW_TABLES = ("title_lines", "rating_lines", "review_rows", "product_dim_snapshot", "time_dim_snapshot")

_SESSIONS: dict[tuple[str, str], tuple[tuple, Star]] = {}


def _state_of_tables(spark: SparkSession, folder: str) -> tuple:
    """Size, number of files and time of change of each raw table, from the file system alone."""
    jvm, state = spark.sparkContext._jvm, []
    for name in RAW_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(path):
            size = files.getContentSummary(path)
            state.append((name, size.getLength(), size.getFileCount(), files.getFileStatus(path).getModificationTime()))
    return tuple(state)


def session_star(spark: SparkSession, folder: str) -> Star:
    """The lake and star over `folder`, reused within a Spark application until a raw table changes.

    When the session names a checkpoint folder, silver and star tables are written there on
    first use (under a fresh subfolder) and read back by every later question; otherwise
    they stay lazy plans over the raw tables.
    """
    key = (spark.sparkContext.applicationId, folder)
    state = _state_of_tables(spark, folder)
    known, star = _SESSIONS.get(key, (None, None))
    if known != state:
        root = scratch_path(spark, "tables") if checkpoint_dir(spark) else None
        star = Star.read(spark, folder, materialize_root=root)
        _SESSIONS[key] = (state, star)
    return star


def session_lake(spark: SparkSession, folder: str) -> Lake:
    """The lake part of `session_star`."""
    return session_star(spark, folder).lake


# ---------------------------------------------------------------- bronze and silver


def ingest_catalog_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze catalog (product_id, year, title) from the catalog CSV lines."""
    return session_lake(spark, folder).bronze_catalog


def catalog_parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog CSV lines without an id, a year and a title field."""
    return session_lake(spark, folder).catalog_rejects


def ingest_review_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze reviews: rows of the three video categories, all 15 columns as text."""
    return session_lake(spark, folder).bronze_reviews


def ingest_block_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze block ratings: each data line with the product id of its header."""
    return session_lake(spark, folder).bronze_block_ratings


def block_parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Block-file lines that cannot become ratings: orphans and wrong field counts."""
    return session_lake(spark, folder).block_rejects


def conform_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Silver catalog of both providers."""
    return session_lake(spark, folder).movies


def conform_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Silver ratings of both providers, typed."""
    return session_lake(spark, folder).ratings


# ---------------------------------------------------------------- lake questions


def catalog_size(spark: SparkSession, folder: str) -> DataFrame:
    return q.catalog_size(session_lake(spark, folder).movies)


def catalog_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return q.catalog_overlap(session_lake(spark, folder).movies, AMAZON, NETFLIX)


def normalized_title_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return q.normalized_title_overlap(session_lake(spark, folder).movies, AMAZON, NETFLIX)


def rating_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return q.rating_comparison(session_lake(spark, folder).ratings, AMAZON, NETFLIX)


def peak_release_year(spark: SparkSession, folder: str) -> DataFrame:
    return q.peak_release_year(session_lake(spark, folder).movies, NETFLIX)


def netflix_exclusive_well_rated(spark: SparkSession, folder: str) -> DataFrame:
    lake = session_lake(spark, folder)
    return q.exclusive_well_rated(lake.movies, lake.ratings, q.LAKE_KEY, NETFLIX, AMAZON)


def amazon_exclusive_well_rated(spark: SparkSession, folder: str) -> DataFrame:
    lake = session_lake(spark, folder)
    return q.exclusive_well_rated(lake.movies, lake.ratings, q.LAKE_KEY, AMAZON, NETFLIX)


def netflix_exclusive_ignore_null_titles(spark: SparkSession, folder: str) -> DataFrame:
    lake = session_lake(spark, folder)
    return q.exclusive_well_rated(lake.movies, lake.ratings, q.LAKE_KEY, NETFLIX, AMAZON, ignore_null_titles=True)


def most_rated_titles(spark: SparkSession, folder: str) -> DataFrame:
    lake = session_lake(spark, folder)
    return q.most_rated_titles(lake.movies, lake.ratings, q.LAKE_KEY, 10)


def most_rated_titles_id_join(spark: SparkSession, folder: str) -> DataFrame:
    lake = session_lake(spark, folder)
    return q.most_rated_titles(lake.movies, lake.ratings, q.ID_KEY, 10)


def top_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    lake = session_lake(spark, folder)
    return q.top_reviewers(lake.movies, lake.ratings, q.LAKE_KEY, 5)


def amazon_rated_on_latest_day(spark: SparkSession, folder: str) -> DataFrame:
    lake = session_lake(spark, folder)
    return q.rated_on_latest_day(lake.movies, lake.ratings, q.LAKE_KEY, AMAZON)


def netflix_rated_on_latest_day(spark: SparkSession, folder: str) -> DataFrame:
    lake = session_lake(spark, folder)
    return q.rated_on_latest_day(lake.movies, lake.ratings, q.LAKE_KEY, NETFLIX)


def netflix_rated_on_latest_day_id_join(spark: SparkSession, folder: str) -> DataFrame:
    lake = session_lake(spark, folder)
    return q.rated_on_latest_day(lake.movies, lake.ratings, q.ID_KEY, NETFLIX)


def amazon_best_on_latest_day(spark: SparkSession, folder: str) -> DataFrame:
    lake = session_lake(spark, folder)
    return q.best_on_latest_day(lake.movies, lake.ratings, q.LAKE_KEY, AMAZON, 10)


def netflix_best_on_latest_day(spark: SparkSession, folder: str) -> DataFrame:
    lake = session_lake(spark, folder)
    return q.best_on_latest_day(lake.movies, lake.ratings, q.LAKE_KEY, NETFLIX, 10)


def latest_day_activity(spark: SparkSession, folder: str) -> DataFrame:
    lake = session_lake(spark, folder)
    return q.latest_day_activity(lake.movies, lake.ratings, q.LAKE_KEY)


# ---------------------------------------------------------------- star loads


def diff_product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    star = session_star(spark, folder)
    return wh.diff_product_dimension(wh.incoming_products(star.lake.movies), star.product_snapshot)


def upsert_product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return session_star(spark, folder).product_dim


def capped_product_load(spark: SparkSession, folder: str) -> DataFrame:
    star = session_star(spark, folder)
    return wh.capped_product_load(star.lake.movies, star.product_snapshot, 1000)


def load_time_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return session_star(spark, folder).time_dim


def load_rating_fact(spark: SparkSession, folder: str) -> DataFrame:
    return session_star(spark, folder).rating_fact


def capped_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    star = session_star(spark, folder)
    return wh.capped_fact_load(star.lake.ratings, star.product_dim, star.time_dim, 5000)


def rating_fact_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    star = session_star(spark, folder)
    return wh.rating_fact_unmatched(star.lake.ratings, star.product_dim, star.time_dim)


def fact_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    star = session_star(spark, folder)
    return wh.fact_load_reconciliation(star.lake.ratings, star.product_dim, star.time_dim)


# ---------------------------------------------------------------- star questions


def star_catalog_size(spark: SparkSession, folder: str) -> DataFrame:
    return q.catalog_size(session_star(spark, folder).product_dim)


def star_catalog_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return q.catalog_overlap(session_star(spark, folder).product_dim, AMAZON, NETFLIX)


def star_rating_comparison(spark: SparkSession, folder: str) -> DataFrame:
    star = session_star(spark, folder)
    return q.rating_comparison_by_catalog(star.catalog, star.undated_ratings, q.STAR_KEY, AMAZON, NETFLIX)


def star_peak_release_year(spark: SparkSession, folder: str) -> DataFrame:
    return q.peak_release_year(session_star(spark, folder).product_dim, NETFLIX)


def star_netflix_exclusive_well_rated(spark: SparkSession, folder: str) -> DataFrame:
    star = session_star(spark, folder)
    return q.exclusive_well_rated(star.catalog, star.undated_ratings, q.STAR_KEY, NETFLIX, AMAZON)


def star_amazon_exclusive_well_rated(spark: SparkSession, folder: str) -> DataFrame:
    star = session_star(spark, folder)
    return q.exclusive_well_rated(star.catalog, star.undated_ratings, q.STAR_KEY, AMAZON, NETFLIX)


def star_most_rated_titles(spark: SparkSession, folder: str) -> DataFrame:
    star = session_star(spark, folder)
    return q.most_rated_titles(star.catalog, star.undated_ratings, q.STAR_KEY, 10)


def star_top_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    star = session_star(spark, folder)
    return q.top_reviewers(star.catalog, star.undated_ratings, q.STAR_KEY, 5)


def star_amazon_rated_on_latest_day(spark: SparkSession, folder: str) -> DataFrame:
    star = session_star(spark, folder)
    return q.rated_on_latest_day(star.catalog, star.ratings, q.STAR_KEY, AMAZON)


def star_netflix_rated_on_latest_day(spark: SparkSession, folder: str) -> DataFrame:
    star = session_star(spark, folder)
    return q.rated_on_latest_day(star.catalog, star.ratings, q.STAR_KEY, NETFLIX)


def star_amazon_best_on_latest_day(spark: SparkSession, folder: str) -> DataFrame:
    star = session_star(spark, folder)
    return q.best_on_latest_day(star.catalog, star.ratings, q.STAR_KEY, AMAZON, 10)


def star_netflix_best_on_latest_day(spark: SparkSession, folder: str) -> DataFrame:
    star = session_star(spark, folder)
    return q.best_on_latest_day(star.catalog, star.ratings, q.STAR_KEY, NETFLIX, 10)


# ---------------------------------------------------------------- reports


def release_year_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return q.release_year_histogram(session_lake(spark, folder).movies, NETFLIX)


def ambiguous_amazon_ids(spark: SparkSession, folder: str) -> DataFrame:
    return r.ambiguous_amazon_ids(session_lake(spark, folder).movies, AMAZON)


def colliding_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    return r.colliding_product_ids(session_lake(spark, folder).movies)


def unrated_catalog_products(spark: SparkSession, folder: str) -> DataFrame:
    lake = session_lake(spark, folder)
    return r.unrated_catalog_products(lake.movies, lake.ratings)


def review_helpfulness_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    return r.review_helpfulness_by_rating(session_lake(spark, folder).bronze_reviews)


def duplicate_ratings_report(spark: SparkSession, folder: str) -> DataFrame:
    return r.duplicate_ratings_report(session_lake(spark, folder).ratings)


def rating_parse_quality(spark: SparkSession, folder: str) -> DataFrame:
    return r.rating_parse_quality(session_lake(spark, folder).ratings)


def product_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    return r.product_rating_summary(session_lake(spark, folder).ratings)


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return r.rating_distribution(session_lake(spark, folder).ratings)


def daily_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    return r.daily_rating_counts(session_lake(spark, folder).ratings)


def calendar_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return r.calendar_coverage(session_lake(spark, folder).ratings)


def customer_activity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return r.customer_activity_distribution(session_lake(spark, folder).ratings)


def shared_title_rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    lake = session_lake(spark, folder)
    return r.shared_title_rating_gap(lake.movies, lake.ratings)


def monthly_rating_volume(spark: SparkSession, folder: str) -> DataFrame:
    s = session_star(spark, folder)
    return r.monthly_rating_volume(s.rating_fact, s.product_dim, s.time_dim)


def ratings_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    s = session_star(spark, folder)
    return r.ratings_by_weekday(s.rating_fact, s.product_dim, s.time_dim)


def quarterly_average_rating(spark: SparkSession, folder: str) -> DataFrame:
    s = session_star(spark, folder)
    return r.quarterly_average_rating(s.rating_fact, s.product_dim, s.time_dim)


def top_titles_per_review_year(spark: SparkSession, folder: str) -> DataFrame:
    s = session_star(spark, folder)
    return r.top_titles_per_review_year(s.rating_fact, s.product_dim, s.time_dim, 5)


def approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    return r.approx_distinct_reviewers(session_lake(spark, folder).ratings)


def approx_rating_date_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return r.approx_rating_date_quantiles(session_lake(spark, folder).ratings)


def approx_heavy_products(spark: SparkSession, folder: str) -> DataFrame:
    return r.approx_heavy_products(session_lake(spark, folder).ratings)


def reviewer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return audience.reviewer_retention(session_lake(spark, folder).ratings)


def ratings_by_review_word(spark: SparkSession, folder: str) -> DataFrame:
    return audience.ratings_by_review_word(session_lake(spark, folder).bronze_reviews)


def ratings_by_film_age(spark: SparkSession, folder: str, question: str = audience.RATINGS_BY_FILM_AGE_SQL) -> DataFrame:
    """The answer to any SQL question over the lake and star tables, by default ratings by film age."""
    return session_star(spark, folder).sql(question)


def titles_liked_together(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.liked_together(session_lake(spark, folder).ratings)


def audience_overlap(spark: SparkSession, folder: str, pairs: DataFrame | None = None) -> DataFrame:
    """Reviewers that products share, for (company, product_id, other_id) or the most rated ones.

    The summaries of one provider's ratings are stored first, those of the others are merged in,
    and the pairs are answered from the merged ones alone.
    """
    ratings = session_lake(spark, folder).ratings
    stored = written(affinity.audience_summaries(ratings.where(ratings["company"] == NETFLIX)), "audiences")
    arrived = affinity.audience_summaries(ratings.where(ratings["company"] != NETFLIX))
    summaries = written(affinity.merge_summaries(stored, arrived), "audiences")
    return affinity.shared_audience(summaries, pairs or affinity.most_rated_pairs(summaries))


def rating_levels(spark: SparkSession, folder: str) -> DataFrame:
    s = session_star(spark, folder)
    return trends.rating_levels(s.rating_fact, s.product_dim, s.time_dim)


def rating_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return trends.rating_bursts(session_lake(spark, folder).ratings)


def title_authority(spark: SparkSession, folder: str) -> DataFrame:
    lake = session_lake(spark, folder)
    return fans.title_authority(lake.movies, lake.ratings)


def launch_catalog(spark: SparkSession, folder: str) -> DataFrame:
    lake = session_lake(spark, folder)
    return fans.launch_catalog(lake.movies, lake.ratings)


def reviewer_rings(spark: SparkSession, folder: str) -> DataFrame:
    return rings.reviewer_rings(session_lake(spark, folder).ratings)


def reviewer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.reviewer_sessions(session_lake(spark, folder).ratings)


def fair_product_scores(spark: SparkSession, folder: str) -> DataFrame:
    return strictness.fair_product_scores(session_lake(spark, folder).ratings)


def review_search(spark: SparkSession, folder: str, questions: Sequence[str] = search.QUESTIONS) -> DataFrame:
    """The ten best reviews for each question, from an index written to the scratch folder."""
    lake, index = session_lake(spark, folder), scratch_path(spark, "review-index")
    search.write_search_index(select_review_rows(lake.raw.review_rows, lake.fragments, keep_position=True), index)
    return search.search_reviews(spark, index, questions)


def link_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    return matching.link_catalogs(session_lake(spark, folder).movies)


# ---------------------------------------------------------------- jobs that write


def product_dim_sync_script(spark: SparkSession, folder: str) -> DataFrame:
    """MySQL statements for the product dimension, also written as text to the scratch folder."""
    statements = product_sync_statements(diff_product_dimension(spark, folder))
    write_sync_script(statements, scratch_path(spark, "product-sync-script"))
    return statements


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every title that Amazon products have had, with the ratings of its time.

    The latest catalog delivery is added to the stored history of the earlier ones. The history
    and the ratings with their version are written to the scratch folder.
    """
    reviews = history.dated_reviews(session_lake(spark, folder).bronze_reviews)
    deliveries = written(history.monthly_deliveries(reviews), "catalog-deliveries")
    latest = deliveries.agg(F.max("delivered")).first()[0]
    stored = spark.createDataFrame([], history.HISTORY)
    for arrived in (F.col("delivered") < F.lit(latest), F.col("delivered") == F.lit(latest)):
        stored = written(history.extend_history(stored, deliveries.where(arrived)), "product-history")
    versioned = written(history.with_valid_version(reviews, stored), "versioned-ratings")
    return history.version_counts(stored, versioned)


def erase_customers(spark: SparkSession, folder: str, requests: DataFrame, out: str | None = None) -> DataFrame:
    """Every table without the customers (company, customer_id) of `requests`, with a report of its rows.

    The new tables are written to `out`, a new folder, or else to the scratch folder; those that were
    read stay as they are.
    """
    star = session_star(spark, folder)
    lake = star.lake
    tables = [
        erasure.raw_rating_lines(lake.raw.rating_lines),
        erasure.raw_review_rows(lake.raw.review_rows, lake.fragments),
        erasure.bronze_table("rating_netflix", written(lake.bronze_block_ratings, "bronze-ratings"), NETFLIX),
        erasure.bronze_table("rating_amazon", lake.bronze_reviews, AMAZON),
        erasure.silver_ratings(lake.ratings),
        erasure.rating_facts(written(star.rating_fact, "rating-fact"), star.product_dim),
    ]
    return erasure.erase_customers(spark, tables, written(requests, "erasure-requests"), out or scratch_path(spark, "erased"))


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Every table built and written anew to the scratch folder, with a report of their rows."""
    return jobs.refresh_warehouse(
        spark,
        RawTables.read(spark, folder),
        f"{folder}/product_dim_snapshot.parquet",
        f"{folder}/time_dim_snapshot.parquet",
        scratch_path(spark, "warehouse"),
    )
