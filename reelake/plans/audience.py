"""Who comes back, what viewers praise, and how ratings follow a film's age."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelake.functions.text import digits_to_int, words_of


def reviewer_retention(ratings: DataFrame) -> DataFrame:
    """Per company and month of first rating: how many reviewers rate again k months later.

    Ratings without a customer or a date are ignored. A reviewer's ratings shrink to the
    distinct months before the first one is looked up, so heavy reviewers stay small.
    """
    month = (F.year("review_date") * 12 + F.month("review_date") - 1).alias("month")
    active = ratings.where("customer_id IS NOT NULL AND review_date IS NOT NULL").select("company", "customer_id", month)
    reviewers = active.groupBy("company", "customer_id").agg(F.min("month").alias("first"), F.collect_set("month").alias("months"))
    counted = (
        reviewers.select("company", "first", F.explode("months").alias("month"))
        .groupBy("company", "first", (F.col("month") - F.col("first")).alias("months_later"))
        .agg(F.count(F.lit(1)).alias("active_reviewers"))
    )
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_reviewers"))).over(Window.partitionBy("company", "first"))
    return counted.withColumn("cohort_size", size).select(
        "company",
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_later",
        "cohort_size",
        "active_reviewers",
        (F.col("active_reviewers") / F.col("cohort_size")).alias("retention"),
    )


def ratings_by_review_word(reviews: DataFrame) -> DataFrame:
    """Per word of headline or body: the reviews that hold it, how many rate well, the mean rating.

    Words are runs of letters and combining marks in lower case. A review counts once for each
    of its words; reviews whose rating is no number are ignored.
    """
    words = words_of("review_headline", "review_body")
    rated = reviews.select(digits_to_int("star_rating").alias("stars"), words.alias("words")).where("stars IS NOT NULL")
    each = rated.select("stars", F.explode(F.array_distinct("words")).alias("word"))
    return each.groupBy("word").agg(
        F.count(F.lit(1)).alias("review_count"), F.count_if(F.col("stars") >= 4).alias("well_rated"), F.avg("stars").alias("avg_rating")
    )


# A question over the star schema, in SQL that Spark and DuckDB both run: how many and how good
# ratings films get by age. Products without a known release year are left out.
RATINGS_BY_FILM_AGE_SQL = """
SELECT p.company, CAST(year(t.calendar_date) - p.year_released AS INT) AS film_age,
       count(*) AS rating_count, avg(f.star_rating) AS avg_rating,
       count(DISTINCT p.surrogate_key) AS products_rated
FROM rating_fact f
JOIN product_dim p ON f.product_surrogate_key = p.surrogate_key
JOIN time_dim t ON f.time_surrogate_key = t.surrogate_key
WHERE p.year_released > 0
GROUP BY p.company, CAST(year(t.calendar_date) - p.year_released AS INT)
"""

REVIEWER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT company, customer_id, CAST(date_trunc('month', review_date) AS DATE) AS m
  FROM ratings WHERE customer_id IS NOT NULL AND review_date IS NOT NULL
),
firsts AS (SELECT company, customer_id, min(m) AS cohort_month FROM active GROUP BY ALL),
sizes AS (SELECT company, cohort_month, count(*) AS cohort_size FROM firsts GROUP BY ALL)
-- body
SELECT company, cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_later, cohort_size,
       count(*) AS active_reviewers, count(*) / cohort_size AS retention
FROM active JOIN firsts USING (company, customer_id) JOIN sizes USING (company, cohort_month)
GROUP BY company, cohort_month, m, cohort_size
"""

RATINGS_BY_REVIEW_WORD_SQL = r"""
WITH rated AS (
  SELECT row_number() OVER () AS n, TRY_CAST(trim(star_rating, {B}) AS INTEGER) AS stars,
         replace(coalesce(review_headline, '') || chr(10) || coalesce(review_body, ''), '<br />', ' ') AS body
  FROM bronze_reviews WHERE regexp_full_match(trim(star_rating, {B}), '[0-9]+')
),
words AS (SELECT DISTINCT n, stars, lower(unnest(regexp_extract_all(body, '[\p{L}\p{M}]+'))) AS word FROM rated)
-- body
SELECT word, count(*) AS review_count, count(*) FILTER (WHERE stars >= 4) AS well_rated, avg(stars) AS avg_rating
FROM words WHERE stars IS NOT NULL GROUP BY word
"""
