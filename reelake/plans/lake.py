"""Bronze and silver layers of the lake.

Bronze keeps each provider's feed as delivered (parsed, not cleaned). Silver conforms both
providers into one catalog (`movies`) and one rating table (`ratings`) with declared types
and a `company` column, so a third provider needs no new query.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelake.functions.text import clean_title, digits_to_int, digits_to_long, iso_date
from reelake.sources.blocks import DEFAULT_CHUNK_LINES, block_ratings, block_rejects, tag_block_lines
from reelake.sources.catalog import catalog_rejects, parse_catalog
from reelake.sources.reviews import VIDEO_FRAGMENTS, select_review_rows
from reelake.sources.sinks import write_parquet

NETFLIX = "Netflix"
AMAZON = "Amazon"


def conform_movies(bronze_catalog: DataFrame, bronze_reviews: DataFrame) -> DataFrame:
    """Silver catalog: the CSV catalog tagged Netflix, plus Amazon (id, cleaned title) pairs.

    Netflix rows are kept as delivered, repeats included. Amazon has no catalog file, so its
    catalog is the distinct (product_id, cleaned title) pairs of its reviews with year 0; an
    id sold under two titles gives two rows.
    """
    netflix = bronze_catalog.select(
        "product_id", F.col("year").cast("int").alias("year_released"), "title", F.lit(NETFLIX).alias("company")
    )
    amazon = (
        bronze_reviews.select("product_id", clean_title("product_title").alias("title"))
        .distinct()
        .select("product_id", F.lit(0).alias("year_released"), "title", F.lit(AMAZON).alias("company"))
    )
    return netflix.unionByName(amazon)


def conform_ratings(bronze_block_ratings: DataFrame, bronze_reviews: DataFrame) -> DataFrame:
    """Silver ratings: both feeds in five typed columns tagged by company.

    Ids and ratings become numbers only when they are all ASCII digits, dates only when they
    are real yyyy-MM-dd days; anything else is NULL and the row is kept. Nothing is filtered
    or de-duplicated.
    """

    def typed(df: DataFrame, company: str) -> DataFrame:
        return df.select(
            "product_id",
            digits_to_long("customer_id").alias("customer_id"),
            digits_to_int("star_rating").alias("star_rating"),
            iso_date("review_date").alias("review_date"),
            F.lit(company).alias("company"),
        )

    return typed(bronze_block_ratings, NETFLIX).unionByName(typed(bronze_reviews, AMAZON))


@dataclass
class RawTables:
    """The raw inputs as line tables: catalog CSV lines, block rating lines, review rows."""

    title_lines: DataFrame
    rating_lines: DataFrame
    review_rows: DataFrame

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        catalog_paths,
        block_paths,
        review_paths,
        review_fragments=VIDEO_FRAGMENTS,
    ) -> "RawTables":
        """The same tables read from the raw files: catalog CSV, block rating text, review TSV."""
        from reelake.sources.lines import read_text_lines
        from reelake.sources.reviews import read_review_rows

        return cls(
            read_text_lines(spark, catalog_paths),
            read_text_lines(spark, block_paths),
            read_review_rows(spark, review_paths, review_fragments),
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "RawTables":
        """Read `<folder>/title_lines.parquet`, `rating_lines.parquet` and `review_rows.parquet`."""
        rd = spark.read.parquet
        return cls(
            rd(f"{folder}/title_lines.parquet"),
            rd(f"{folder}/rating_lines.parquet"),
            rd(f"{folder}/review_rows.parquet"),
        )


def materialized(df: DataFrame, root: str | None, name: str, write=write_parquet) -> DataFrame:
    """`df` written once as Parquet at `root/name` and read back, or `df` itself without a root.

    Writing cuts the lineage (a lost executor re-reads the table rather than re-parsing raw
    text) and lets every later query scan the table with column pruning and, for
    partitioned tables, partition pruning.
    """
    if not root:
        return df
    path = write(df, f"{root.rstrip('/')}/{name}")
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def write_by_company(ratings: DataFrame, path: str) -> str:
    """Write silver ratings at `path`, one folder per company, and return the path.

    Each provider's feed is written on its own. Written together with `partitionBy`, all ratings
    of a task would first be sorted by company, in memory that grows with them.
    """
    for company in (NETFLIX, AMAZON):
        write_parquet(ratings.where(F.col("company") == company).drop("company"), f"{path}/company={company}")
    return path


class Lake:
    """Bronze and silver tables derived from the raw line tables.

    Bronze tables stay lazy plans over the raw tables. With `materialize_root` (a folder
    shared by the cluster), the silver tables are written there on first use and read back,
    as the silver job stores them; without it they stay lazy too.
    """

    def __init__(
        self,
        raw: RawTables,
        chunk_lines: int = DEFAULT_CHUNK_LINES,
        fragments=VIDEO_FRAGMENTS,
        materialize_root: str | None = None,
    ):
        self.raw = raw
        self.chunk_lines = chunk_lines
        self.fragments = fragments
        self.materialize_root = materialize_root

    @classmethod
    def read(cls, spark: SparkSession, folder: str, **kw) -> "Lake":
        return cls(RawTables.read(spark, folder), **kw)

    @cached_property
    def bronze_catalog(self) -> DataFrame:
        return parse_catalog(self.raw.title_lines)

    @cached_property
    def catalog_rejects(self) -> DataFrame:
        return catalog_rejects(self.raw.title_lines)

    @cached_property
    def bronze_reviews(self) -> DataFrame:
        return select_review_rows(self.raw.review_rows, self.fragments)

    @cached_property
    def tagged_block_lines(self) -> DataFrame:
        return tag_block_lines(self.raw.rating_lines, self.chunk_lines)

    @cached_property
    def bronze_block_ratings(self) -> DataFrame:
        return block_ratings(self.tagged_block_lines)

    @cached_property
    def block_rejects(self) -> DataFrame:
        return block_rejects(self.tagged_block_lines)

    def register_views(self) -> None:
        """Expose the silver tables as temporary views `movies` and `ratings` (also named `rating`)."""
        self.movies.createOrReplaceTempView("movies")
        for name in ("ratings", "rating"):
            self.ratings.createOrReplaceTempView(name)

    def sql(self, text: str) -> DataFrame:
        """Run Spark SQL over the silver tables, registered as views `movies` and `ratings`."""
        self.register_views()
        return self.movies.sparkSession.sql(text)

    @cached_property
    def movies(self) -> DataFrame:
        return materialized(conform_movies(self.bronze_catalog, self.bronze_reviews), self.materialize_root, "movies")

    @cached_property
    def ratings(self) -> DataFrame:
        df = conform_ratings(self.bronze_block_ratings, self.bronze_reviews)
        return materialized(df, self.materialize_root, "ratings", write_by_company)


# ---------------------------------------------------------------- reference SQL
# The bronze and silver tables over the raw line tables, as DuckDB common table expressions
# (`{B}` stands for the stripped blank characters).
LAKE_TABLES_SQL = r"""
catalog_lines AS (
  SELECT file_name, line_no, line, trim(line, {B}) AS s FROM title_lines
),
bronze_catalog AS (
  SELECT trim(regexp_extract(s, '^([^,]*),', 1), {B}) AS product_id,
         CASE WHEN regexp_full_match(trim(regexp_extract(s, '^[^,]*,([^,]*),', 1), {B}), '[0-9]+')
              THEN TRY_CAST(trim(regexp_extract(s, '^[^,]*,([^,]*),', 1), {B}) AS INTEGER) END AS year,
         regexp_extract(s, '(?s)^[^,]*,[^,]*,(.*)$', 1) AS title
  FROM catalog_lines
  WHERE s <> '' AND length(s) - length(replace(s, ',', '')) >= 2
),
catalog_rejects AS (
  SELECT file_name, line_no, line, 'field_count' AS reason
  FROM catalog_lines
  WHERE s <> '' AND length(s) - length(replace(s, ',', '')) < 2
),
block_lines AS (
  SELECT file_name, line_no, line, trim(line, {B}) AS s FROM rating_lines
),
block_tagged AS (
  SELECT file_name, line_no, line, s, contains(s, ':') AS head,
         last_value(CASE WHEN contains(s, ':') THEN trim(split_part(s, ':', 1), {B}) END IGNORE NULLS)
           OVER (PARTITION BY file_name ORDER BY line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pid
  FROM block_lines WHERE s <> ''
),
block_data AS (
  SELECT file_name, line_no, line, pid, string_split(s, ',') AS f FROM block_tagged WHERE NOT head
),
bronze_block_ratings AS (
  SELECT pid AS product_id, trim(f[1], {B}) AS customer_id, trim(f[2], {B}) AS star_rating,
         trim(f[3], {B}) AS review_date
  FROM block_data WHERE pid IS NOT NULL AND len(f) = 3
),
block_rejects AS (
  SELECT file_name, line_no, line, CASE WHEN pid IS NULL THEN 'orphan' ELSE 'field_count' END AS reason
  FROM block_data WHERE pid IS NULL OR len(f) <> 3
),
bronze_reviews AS (
  SELECT marketplace, customer_id, review_id, product_id, product_parent, product_title, product_category,
         star_rating, helpful_votes, total_votes, vine, verified_purchase, review_headline, review_body,
         review_date
  FROM review_rows
  WHERE contains(file_name, 'Video_v1_00') OR contains(file_name, 'Video_DVD_v1_00')
     OR contains(file_name, 'Digital_Video_Download_v1_00')
),
movies AS (
  SELECT product_id, year AS year_released, title, 'Netflix' AS company FROM bronze_catalog
  UNION ALL
  SELECT product_id, 0 AS year_released, title, 'Amazon' AS company
  FROM (SELECT DISTINCT product_id, regexp_replace(product_title, '(?s) \[.*$', '') AS title FROM bronze_reviews)
),
typed_feeds AS (
  SELECT product_id, trim(customer_id, {B}) AS c, trim(star_rating, {B}) AS r, trim(review_date, {B}) AS d,
         'Netflix' AS company FROM bronze_block_ratings
  UNION ALL
  SELECT product_id, trim(customer_id, {B}), trim(star_rating, {B}), trim(review_date, {B}), 'Amazon'
  FROM bronze_reviews
),
ratings AS (
  SELECT product_id,
         CASE WHEN regexp_full_match(c, '[0-9]+') THEN TRY_CAST(c AS BIGINT) END AS customer_id,
         CASE WHEN regexp_full_match(r, '[0-9]+') THEN TRY_CAST(r AS INTEGER) END AS star_rating,
         CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d AS DATE) END AS review_date,
         company
  FROM typed_feeds
)
"""

INGEST_CATALOG_CSV_SQL = "SELECT product_id, year, title FROM bronze_catalog"
CATALOG_PARSE_REJECTS_SQL = "SELECT file_name, line_no, line, reason FROM catalog_rejects"
INGEST_BLOCK_RATINGS_SQL = "SELECT product_id, customer_id, star_rating, review_date FROM bronze_block_ratings"
BLOCK_PARSE_REJECTS_SQL = "SELECT file_name, line_no, line, reason FROM block_rejects"
INGEST_REVIEW_TSV_SQL = "SELECT * FROM bronze_reviews"
CONFORM_MOVIES_SQL = "SELECT product_id, year_released, title, company FROM movies"
CONFORM_RATINGS_SQL = "SELECT product_id, customer_id, star_rating, review_date, company FROM ratings"
