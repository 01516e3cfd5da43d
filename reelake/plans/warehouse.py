"""Star schema loads: calendar and time dimension, product dimension upsert, rating fact.

Dimensions are Type 1 (no history). Every load is idempotent: rerunning it over its own
output changes nothing. New snapshots are written to new locations, never over the table
being read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelake.functions.dates import calendar_columns, yyyymmdd_key
from reelake.operators.keys import assign_keys
from reelake.operators.ranking import repeatable_choice
from reelake.schemas import PRODUCT_DIM, RATING_FACT, TIME_DIM

CALENDAR_START = dt.date(1995, 1, 1)
CALENDAR_END = dt.date(2015, 12, 31)
NATURAL_KEY = ["product_id", "company"]
TRACKED = ["title", "year_released"]


# ---------------------------------------------------------------- calendar and time dimension


def build_calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from `start` to `end`, both included (none if start is after end).

    Columns: calendar_date, date_key (yyyyMMdd), then the calendar attributes.
    """
    days = spark.range(1).select(
        F.explode(
            F.when(
                F.lit(start) <= F.lit(end), F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
            ).otherwise(F.array().cast("array<date>"))
        ).alias("calendar_date")
    )
    d = F.col("calendar_date")
    return days.select("calendar_date", yyyymmdd_key(d).alias("date_key"), *[c.alias(n) for n, c in calendar_columns(d).items()])


def load_time_dimension(calendar: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored days unchanged, plus every calendar day whose date is not stored yet."""
    missing = calendar.join(stored.select("calendar_date"), "calendar_date", "left_anti")
    added = missing.withColumnRenamed("date_key", "surrogate_key").select(*TIME_DIM.fieldNames())
    return stored.select(*TIME_DIM.fieldNames()).unionByName(added)


# ---------------------------------------------------------------- product dimension


def incoming_products(movies: DataFrame) -> DataFrame:
    """The silver catalog reduced to one row per natural key (product_id, company).

    The kept row has the smallest non-NULL title in binary order (NULL only when all are
    NULL); ties go to the smallest year, NULL last.
    """
    best = F.min(
        F.struct(
            F.col("title").isNull().alias("tn"),
            F.col("title").alias("t"),
            F.col("year_released").isNull().alias("yn"),
            F.col("year_released").alias("y"),
        )
    )
    g = movies.groupBy(*NATURAL_KEY).agg(best.alias("_b"))
    return g.select(*NATURAL_KEY, F.col("_b.y").alias("year_released"), F.col("_b.t").alias("title"))


def _key_match(a: DataFrame, b: DataFrame):
    return [a[c].eqNullSafe(b[c]) for c in NATURAL_KEY]


def diff_product_dimension(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Label each incoming natural key 'insert', 'update' or 'unchanged' against the stored dimension.

    A key is an update when any stored row of it differs in title or year, NULL compared as
    a value. surrogate_key is the smallest stored key of the natural key (NULL for inserts).
    Stored-only keys are not output; nothing is deleted. Natural keys match null-safely, so a
    rerun finds every key it inserted.
    """
    s = stored.alias("s")
    per_key = s.groupBy(*NATURAL_KEY).agg(
        F.min("surrogate_key").alias("surrogate_key"),
        F.collect_set(F.struct("title", "year_released")).alias("_versions"),
    )
    i = incoming.alias("i")
    j = i.join(per_key.alias("p"), _key_match(i, per_key.alias("p")), "left")
    present = F.col("p.surrogate_key").isNotNull() | F.col("p._versions").isNotNull()
    same = F.forall(
        F.col("p._versions"),
        lambda v: v["title"].eqNullSafe(F.col("i.title")) & v["year_released"].eqNullSafe(F.col("i.year_released")),
    )
    action = F.when(~present, "insert").when(same, "unchanged").otherwise("update")
    return j.select(
        F.col("i.product_id").alias("product_id"),
        F.col("i.company").alias("company"),
        action.alias("action"),
        F.col("p.surrogate_key").cast("bigint").alias("surrogate_key"),
        F.col("i.year_released").alias("year_released"),
        F.col("i.title").alias("title"),
    )


def apply_product_diff(diff: DataFrame, stored: DataFrame) -> DataFrame:
    """The new dimension snapshot: stored rows (updated where the diff says so) plus inserts.

    Updated rows keep surrogate_key, product_id and company. Inserts get new distinct keys
    above the largest stored key.
    """
    upd = diff.where(F.col("action") == "update").select(
        *NATURAL_KEY, F.col("title").alias("_t"), F.col("year_released").alias("_y")
    )
    s = stored.alias("s")
    u = upd.alias("u")
    j = s.join(u, _key_match(s, u), "left")
    hit = F.col("u._t").isNotNull() | F.col("u._y").isNotNull() | F.col("u.product_id").isNotNull() | F.col("u.company").isNotNull()
    kept = j.select(
        F.col("s.surrogate_key").alias("surrogate_key"),
        F.col("s.product_id").alias("product_id"),
        F.when(hit, F.col("u._y")).otherwise(F.col("s.year_released")).alias("year_released"),
        F.when(hit, F.col("u._t")).otherwise(F.col("s.title")).alias("title"),
        F.col("s.company").alias("company"),
    )
    inserts = diff.where(F.col("action") == "insert").select(*NATURAL_KEY, "year_released", "title")
    start = stored.select(F.max("surrogate_key")).scalar()
    new = assign_keys(inserts, NATURAL_KEY, start).select(*PRODUCT_DIM.fieldNames())
    return kept.unionByName(new)


def upsert_product_dimension(movies: DataFrame, stored: DataFrame) -> DataFrame:
    """Type 1 upsert of the silver catalog into the product dimension (no cap)."""
    return apply_product_diff(diff_product_dimension(incoming_products(movies), stored), stored)


def capped_product_load(movies: DataFrame, stored: DataFrame, n: int = 1000) -> DataFrame:
    """The upsert applied to at most `n` incoming natural keys per company, chosen repeatably."""
    chosen = repeatable_choice(incoming_products(movies), ["company"], ["product_id", "title", "year_released"], n)
    return apply_product_diff(diff_product_dimension(chosen, stored), stored)


# ---------------------------------------------------------------- rating fact


def time_lookup(time_dim: DataFrame) -> DataFrame:
    """(time_surrogate_key, review_date) pairs of the time dimension."""
    return time_dim.select(F.col("surrogate_key").alias("time_surrogate_key"), F.col("calendar_date").alias("review_date"))


def fact_candidates(ratings: DataFrame, product_dim: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Ratings with both surrogate keys and the product's company; unmatched ratings drop out.

    Both joins are left to adaptive execution, which broadcasts a dimension that is small at
    run time and splits skewed partitions otherwise. NULL keys match nothing.
    """
    p = product_dim.select(
        F.col("surrogate_key").alias("product_surrogate_key"), "product_id", "company"
    )
    j = ratings.join(p, ["product_id", "company"]).join(time_lookup(time_dim), "review_date")
    return j.select("product_surrogate_key", "time_surrogate_key", "customer_id", "star_rating", "company")


def load_rating_fact(ratings: DataFrame, product_dim: DataFrame, time_dim: DataFrame) -> DataFrame:
    """The rating fact: (product_surrogate_key, time_surrogate_key, customer_id, star_rating)."""
    return fact_candidates(ratings, product_dim, time_dim).select(*RATING_FACT.fieldNames())


def capped_fact_load(ratings: DataFrame, product_dim: DataFrame, time_dim: DataFrame, n: int = 5000) -> DataFrame:
    """At most `n` fact rows per company, chosen repeatably from the full fact load."""
    c = fact_candidates(ratings, product_dim, time_dim)
    return repeatable_choice(c, ["company"], RATING_FACT.fieldNames(), n).select(*RATING_FACT.fieldNames())


def rating_fact_unmatched(ratings: DataFrame, product_dim: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Ratings that yield no fact row, with reason 'no_product' or else 'no_date'."""
    keys = product_dim.select("product_id", "company").distinct().withColumn("_p", F.lit(True))
    days = time_lookup(time_dim).select("review_date").distinct().withColumn("_d", F.lit(True))
    j = ratings.join(keys, ["product_id", "company"], "left").join(days, "review_date", "left")
    reason = F.when(F.col("_p").isNull(), "no_product").when(F.col("_d").isNull(), "no_date")
    return j.select(*ratings.columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def fact_load_reconciliation(ratings: DataFrame, product_dim: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Per company: input ratings, ratings loaded, and ratings dropped for each reason.

    Ratings are counted by company, product and date before they meet the dimensions.
    """
    counted = ratings.groupBy("company", "product_id", "review_date").agg(F.count(F.lit(1)).alias("n"))
    keys = product_dim.select("product_id", "company").distinct().withColumn("_p", F.lit(True))
    days = time_lookup(time_dim).select("review_date").distinct().withColumn("_d", F.lit(True))
    j = counted.join(keys, ["product_id", "company"], "left").join(days, "review_date", "left")

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0)))

    return j.groupBy("company").agg(
        F.sum("n").alias("input_rows"),
        rows_where(F.col("_p").isNotNull() & F.col("_d").isNotNull()).alias("loaded_rows"),
        rows_where(F.col("_p").isNull()).alias("no_product"),
        rows_where(F.col("_p").isNotNull() & F.col("_d").isNull()).alias("no_date"),
    )


# ---------------------------------------------------------------- reference SQL
# The star tables over the lake tables and the stored snapshots, as DuckDB common table
# expressions. Keys of inserted products are open in the upsert; here they are numbered in
# natural-key order above the stored maximum.
STAR_TABLES_SQL = r"""
calendar AS (
  SELECT CAST(d AS DATE) AS calendar_date
  FROM generate_series(TIMESTAMP '1995-01-01', TIMESTAMP '2015-12-31', INTERVAL 1 DAY) t(d)
),
time_dim AS (
  SELECT surrogate_key, calendar_date, month, year, day_of_month, day_of_week, quarter, day_abbr, day_name,
         month_abbr, month_name, half_year
  FROM time_dim_snapshot
  UNION ALL
  SELECT CAST(year(calendar_date) * 10000 + month(calendar_date) * 100 + day(calendar_date) AS BIGINT),
         calendar_date, CAST(month(calendar_date) AS INTEGER), CAST(year(calendar_date) AS INTEGER),
         CAST(day(calendar_date) AS INTEGER), CAST(dayofweek(calendar_date) + 1 AS INTEGER),
         CAST(quarter(calendar_date) AS INTEGER), strftime(calendar_date, '%a'), strftime(calendar_date, '%A'),
         strftime(calendar_date, '%b'), strftime(calendar_date, '%B'),
         CAST(CASE WHEN month(calendar_date) <= 6 THEN 1 ELSE 2 END AS INTEGER)
  FROM calendar WHERE calendar_date NOT IN (SELECT calendar_date FROM time_dim_snapshot)
),
incoming AS (
  SELECT product_id, company, year_released, title FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, company
                                 ORDER BY title ASC NULLS LAST, year_released ASC NULLS LAST) AS rn
    FROM movies
  ) WHERE rn = 1
),
product_diff AS (
  SELECT i.product_id, i.company,
         CASE WHEN count(s.surrogate_key) = 0 THEN 'insert'
              WHEN count(*) FILTER (WHERE s.surrogate_key IS NOT NULL
                                      AND (s.title IS DISTINCT FROM i.title
                                           OR s.year_released IS DISTINCT FROM i.year_released)) > 0
              THEN 'update' ELSE 'unchanged' END AS action,
         min(s.surrogate_key) AS surrogate_key, i.year_released, i.title
  FROM incoming i LEFT JOIN product_dim_snapshot s
    ON s.product_id IS NOT DISTINCT FROM i.product_id AND s.company IS NOT DISTINCT FROM i.company
  GROUP BY i.product_id, i.company, i.year_released, i.title
),
product_dim AS (
  SELECT s.surrogate_key, s.product_id,
         CASE WHEN u.company IS NOT NULL THEN u.year_released ELSE s.year_released END AS year_released,
         CASE WHEN u.company IS NOT NULL THEN u.title ELSE s.title END AS title, s.company
  FROM product_dim_snapshot s
  LEFT JOIN (SELECT * FROM product_diff WHERE action = 'update') u
    ON s.product_id IS NOT DISTINCT FROM u.product_id AND s.company IS NOT DISTINCT FROM u.company
  UNION ALL
  SELECT (SELECT max(surrogate_key) FROM product_dim_snapshot)
           + row_number() OVER (ORDER BY company, product_id),
         product_id, year_released, title, company
  FROM product_diff WHERE action = 'insert'
),
rating_fact AS (
  SELECT p.surrogate_key AS product_surrogate_key, t.surrogate_key AS time_surrogate_key,
         r.customer_id, r.star_rating
  FROM ratings r JOIN product_dim p ON r.product_id = p.product_id AND r.company = p.company
  JOIN time_dim t ON r.review_date = t.calendar_date
)
"""

LOAD_TIME_DIMENSION_SQL = "SELECT * FROM time_dim"
DIFF_PRODUCT_DIMENSION_SQL = (
    "SELECT product_id, company, action, CAST(surrogate_key AS BIGINT) AS surrogate_key, year_released, title "
    "FROM product_diff"
)

RATING_FACT_UNMATCHED_SQL = """
SELECT r.product_id, r.customer_id, r.star_rating, r.review_date, r.company,
       CASE WHEN NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.product_id = r.product_id AND p.company = r.company)
            THEN 'no_product' ELSE 'no_date' END AS reason
FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.product_id = r.product_id AND p.company = r.company)
   OR NOT EXISTS (SELECT 1 FROM time_dim t WHERE t.calendar_date = r.review_date)
"""

FACT_LOAD_RECONCILIATION_SQL = """
SELECT company, CAST(count(*) AS BIGINT) AS input_rows,
       CAST(count(*) FILTER (WHERE has_p AND has_d) AS BIGINT) AS loaded_rows,
       CAST(count(*) FILTER (WHERE NOT has_p) AS BIGINT) AS no_product,
       CAST(count(*) FILTER (WHERE has_p AND NOT has_d) AS BIGINT) AS no_date
FROM (
  SELECT r.company,
         EXISTS (SELECT 1 FROM product_dim p WHERE p.product_id = r.product_id AND p.company = r.company) AS has_p,
         EXISTS (SELECT 1 FROM time_dim t WHERE t.calendar_date = r.review_date) AS has_d
  FROM ratings r
) GROUP BY company
"""
