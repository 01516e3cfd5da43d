"""Data-quality and activity reports over the lake and the star schema.

Like the questions, every report reduces the large rating side with a partial aggregation
before it meets the catalog or a dimension, so skewed products and heavy reviewers are
collapsed map-side instead of landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelake.functions.numeric import half_up_percent
from reelake.functions.text import strip_blanks
from reelake.operators.ranking import top_k_per_group
from reelake.plans.lake import AMAZON, NETFLIX

# ---------------------------------------------------------------- catalog reports


def ambiguous_amazon_ids(movies: DataFrame, company: str = AMAZON) -> DataFrame:
    """Ids of `company` with two or more distinct titles (NULL counting as one), and the titles."""
    m = movies.where(F.col("company") == company)
    g = m.groupBy("product_id").agg(
        (F.count_distinct("title") + F.max(F.col("title").isNull()).cast("bigint")).alias("title_count"),
        F.array_sort(F.collect_set("title")).alias("titles"),
    )
    return g.where(F.col("title_count") >= 2).select("product_id", F.col("title_count").cast("bigint"), "titles")


def colliding_product_ids(movies: DataFrame, a: str = AMAZON, n: str = NETFLIX) -> DataFrame:
    """Ids present in both providers' catalogs, with each side's smallest title."""
    g = movies.where(F.col("company").isin(a, n)).groupBy("product_id").agg(
        F.max(F.col("company") == a).alias("_a"),
        F.max(F.col("company") == n).alias("_n"),
        F.min(F.when(F.col("company") == n, F.col("title"))).alias("netflix_title"),
        F.min(F.when(F.col("company") == a, F.col("title"))).alias("amazon_title"),
    )
    return g.where(F.col("_a") & F.col("_n")).select("product_id", "netflix_title", "amazon_title")


def unrated_catalog_products(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalog keys (product_id, company) with no rating at all, with their smallest title."""
    keys = movies.where(F.col("product_id").isNotNull()).groupBy("product_id", "company").agg(
        F.min("title").alias("title")
    )
    rated = ratings.select("product_id", "company").distinct()
    return keys.join(rated, ["product_id", "company"], "left_anti").select("product_id", "company", "title")


# ---------------------------------------------------------------- rating reports


def review_helpfulness_by_rating(bronze_reviews: DataFrame) -> DataFrame:
    """Per review star rating (typed as in silver, NULL one group): reviews, helpful and total
    votes, and the helpful share of all votes in percent (NULL without votes).

    Vote counts that are not all digits count as missing.
    """
    from reelake.functions.text import digits_to_int, digits_to_long

    r = bronze_reviews.select(
        digits_to_int("star_rating").alias("star_rating"),
        digits_to_long("helpful_votes").alias("h"),
        digits_to_long("total_votes").alias("t"),
    )
    g = r.groupBy("star_rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.coalesce(F.sum("h"), F.lit(0)).alias("helpful_votes"),
        F.coalesce(F.sum("t"), F.lit(0)).alias("total_votes"),
    )
    return g.select(
        "star_rating",
        "reviews",
        F.col("helpful_votes").cast("bigint"),
        F.col("total_votes").cast("bigint"),
        half_up_percent(F.col("helpful_votes"), F.col("total_votes")).alias("helpful_pct"),
    )


def duplicate_ratings_report(ratings: DataFrame) -> DataFrame:
    """Ratings occurring more than once as identical rows (NULL equal to NULL), with copies."""
    cols = ["product_id", "customer_id", "star_rating", "review_date", "company"]
    g = ratings.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2)


def rating_parse_quality(ratings: DataFrame) -> DataFrame:
    """Per company: rows, rows missing each usable value, and ratings outside 1 to 5."""
    pid = strip_blanks("product_id")
    return ratings.groupBy("company").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("product_id").isNull() | (pid == "")).alias("null_product"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
        F.count_if(F.col("star_rating").isNull()).alias("null_rating"),
        F.count_if(F.col("review_date").isNull()).alias("null_date"),
        F.count_if((F.col("star_rating") < 1) | (F.col("star_rating") > 5)).alias("rating_out_of_range"),
    )


def product_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per (product_id, company) in the ratings: counts, mean rating, first and last date."""
    return ratings.groupBy("product_id", "company").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.count("star_rating").alias("rated_count"),
        F.avg("star_rating").alias("avg_rating"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Per company and star rating (NULL one group): rows and share of the company's rows."""
    g = ratings.groupBy("company", "star_rating").agg(F.count(F.lit(1)).alias("rating_count"))
    total = F.sum("rating_count").over(Window.partitionBy("company"))
    return g.select(
        "company", "star_rating", "rating_count", half_up_percent(F.col("rating_count"), total).alias("pct")
    )


def daily_rating_counts(ratings: DataFrame) -> DataFrame:
    """Per company and review date (NULL one group): ratings and distinct products rated."""
    per = ratings.groupBy("company", "review_date", "product_id").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("company", "review_date").agg(
        F.sum("n").cast("bigint").alias("rating_count"),
        F.count("product_id").alias("products_rated"),
    )


def calendar_coverage(ratings: DataFrame) -> DataFrame:
    """Per company: first and last rating date, days with ratings, and days between them with none."""
    days = ratings.where(F.col("review_date").isNotNull()).groupBy("company", "review_date").agg(F.lit(1).alias("_x"))
    g = days.groupBy("company").agg(
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
        F.count(F.lit(1)).alias("rated_days"),
    )
    span = F.datediff("last_date", "first_date") + 1
    return g.select("company", "first_date", "last_date", "rated_days", (span - F.col("rated_days")).cast("bigint").alias("missing_days"))


def customer_activity_distribution(ratings: DataFrame) -> DataFrame:
    """How many customers of each company gave exactly k ratings, for every k that occurs."""
    per = ratings.where(F.col("customer_id").isNotNull()).groupBy("company", "customer_id").agg(
        F.count(F.lit(1)).alias("ratings_per_customer")
    )
    return per.groupBy("company", "ratings_per_customer").agg(F.count(F.lit(1)).alias("customers"))


def shared_title_rating_gap(movies: DataFrame, ratings: DataFrame, a: str = AMAZON, n: str = NETFLIX) -> DataFrame:
    """For titles both providers carry: each side's rating count and mean, and the gap."""
    titled = movies.where(F.col("title").isNotNull() & F.col("company").isin(a, n))
    shared = (
        titled.groupBy("title")
        .agg(F.max(F.col("company") == a).alias("_a"), F.max(F.col("company") == n).alias("_n"))
        .where(F.col("_a") & F.col("_n"))
        .select("title")
    )
    keys = titled.select("title", "product_id", "company").distinct().join(shared, "title", "left_semi")
    stats = ratings.groupBy("product_id", "company").agg(
        F.count(F.lit(1)).alias("c"), F.sum("star_rating").alias("s"), F.count("star_rating").alias("k")
    )
    j = keys.join(stats, ["product_id", "company"], "left")

    def side(c: str, col: str):
        return F.coalesce(F.sum(F.when(F.col("company") == c, F.col(col))), F.lit(0))

    g = j.groupBy("title").agg(
        side(a, "c").alias("amazon_count"),
        side(a, "s").alias("_sa"),
        side(a, "k").alias("_ka"),
        side(n, "c").alias("netflix_count"),
        side(n, "s").alias("_sn"),
        side(n, "k").alias("_kn"),
    )
    amazon_avg = F.when(F.col("_ka") > 0, F.col("_sa") / F.col("_ka"))
    netflix_avg = F.when(F.col("_kn") > 0, F.col("_sn") / F.col("_kn"))
    return g.select(
        "title",
        F.col("amazon_count").cast("bigint"),
        amazon_avg.alias("amazon_avg"),
        F.col("netflix_count").cast("bigint"),
        netflix_avg.alias("netflix_avg"),
        (amazon_avg - netflix_avg).alias("avg_gap"),
    )


# ---------------------------------------------------------------- star reports


def fact_rollup(fact: DataFrame, product_dim: DataFrame, time_dim: DataFrame, time_cols: list[str]) -> DataFrame:
    """Fact rows per (product key, time key) reduced first, then joined to both dimensions.

    Output: company, product_id, title, the requested calendar columns, n (fact rows),
    s (sum of ratings) and k (non-NULL ratings).
    """
    per = fact.groupBy("product_surrogate_key", "time_surrogate_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("star_rating").alias("s"), F.count("star_rating").alias("k")
    )
    p = product_dim.select(F.col("surrogate_key").alias("product_surrogate_key"), "company", "product_id", "title")
    t = time_dim.select(F.col("surrogate_key").alias("time_surrogate_key"), *time_cols)
    return per.join(p, "product_surrogate_key").join(t, "time_surrogate_key")


def _avg(s: str = "s", k: str = "k"):
    return F.when(F.sum(k) > 0, F.sum(s) / F.sum(k))


def monthly_rating_volume(fact: DataFrame, product_dim: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Fact ratings per company and calendar month: count, mean rating, distinct products."""
    r = fact_rollup(fact, product_dim, time_dim, ["year", "month"])
    per = r.groupBy("company", "year", "month", "product_id").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("k").alias("k")
    )
    return per.groupBy("company", "year", "month").agg(
        F.sum("n").cast("bigint").alias("rating_count"),
        _avg().alias("avg_rating"),
        F.count("product_id").alias("products_rated"),
    )


def ratings_by_weekday(fact: DataFrame, product_dim: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Fact ratings per company and day of week (1 = Sunday): count and mean rating."""
    r = fact_rollup(fact, product_dim, time_dim, ["day_of_week", "day_name"])
    return r.groupBy("company", "day_of_week", "day_name").agg(
        F.sum("n").cast("bigint").alias("rating_count"), _avg().alias("avg_rating")
    )


def quarterly_average_rating(fact: DataFrame, product_dim: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Mean fact rating per company and quarter, with the change from the previous quarter with facts."""
    r = fact_rollup(fact, product_dim, time_dim, ["year", "quarter"])
    g = r.groupBy("company", "year", "quarter").agg(
        F.sum("n").cast("bigint").alias("rating_count"), _avg().alias("avg_rating")
    )
    prev = F.lag("avg_rating").over(Window.partitionBy("company").orderBy("year", "quarter"))
    return g.withColumn("change", F.col("avg_rating") - prev)


def top_titles_per_review_year(
    fact: DataFrame, product_dim: DataFrame, time_dim: DataFrame, k: int = 5
) -> DataFrame:
    """The k titles with the most fact ratings per company and review year."""
    r = fact_rollup(fact, product_dim, time_dim, ["year"])
    g = r.groupBy("company", "year", "title").agg(F.sum("n").cast("bigint").alias("rating_count"))
    top = top_k_per_group(g, ["company", "year"], [F.desc("rating_count"), F.asc_nulls_first("title")], k)
    return top.select("company", "year", "title", "rating_count")


# ---------------------------------------------------------------- estimates in bounded memory


def approx_distinct_reviewers(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL customers per company (HyperLogLog++, relative error ~rsd)."""
    return ratings.groupBy("company").agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))


def approx_rating_date_quantiles(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile review date per company (rank error ~1/accuracy)."""
    q = F.percentile_approx("review_date", [0.5, 0.9], accuracy)
    g = ratings.where(F.col("review_date").isNotNull()).groupBy("company").agg(q.alias("_q"))
    return g.select("company", F.col("_q")[0].alias("median_date"), F.col("_q")[1].alias("p90_date"))


def approx_heavy_products(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least `share` of their company's ratings, with their rating counts.

    Counts are exact: a grouped count is combined map-side and spills, so each task works in
    bounded memory, and an exact count is within any error bound. The per-company totals are
    one row per company.
    """
    per = ratings.where(F.col("product_id").isNotNull()).groupBy("company", "product_id").agg(
        F.count(F.lit(1)).alias("approx_count")
    )
    totals = ratings.groupBy("company").agg(F.count(F.lit(1)).alias("_total"))
    j = per.join(F.broadcast(totals), "company")
    return j.where(F.col("approx_count") >= F.lit(share) * F.col("_total")).select("company", "product_id", "approx_count")


# ---------------------------------------------------------------- reference SQL
# Over the lake tables `movies` and `ratings`, and the star tables `rating_fact`,
# `product_dim` and `time_dim`.

AMBIGUOUS_AMAZON_IDS_SQL = """
SELECT product_id,
       CAST(count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS title_count,
       list_sort(list(DISTINCT title) FILTER (WHERE title IS NOT NULL)) AS titles
FROM movies WHERE company = 'Amazon' GROUP BY product_id
HAVING count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) >= 2
"""

COLLIDING_PRODUCT_IDS_SQL = """
SELECT product_id, min(title) FILTER (WHERE company = 'Netflix') AS netflix_title,
       min(title) FILTER (WHERE company = 'Amazon') AS amazon_title
FROM movies GROUP BY product_id
HAVING count(*) FILTER (WHERE company = 'Amazon') > 0 AND count(*) FILTER (WHERE company = 'Netflix') > 0
"""

UNRATED_CATALOG_PRODUCTS_SQL = """
SELECT m.product_id, m.company, min(m.title) AS title FROM movies m
WHERE m.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.product_id = m.product_id AND r.company = m.company)
GROUP BY m.product_id, m.company
"""

REVIEW_HELPFULNESS_BY_RATING_SQL = """
SELECT star_rating, CAST(count(*) AS BIGINT) AS reviews, CAST(coalesce(sum(h), 0) AS BIGINT) AS helpful_votes,
       CAST(coalesce(sum(t), 0) AS BIGINT) AS total_votes,
       CASE WHEN coalesce(sum(t), 0) <> 0
            THEN CAST((20000 * CAST(coalesce(sum(h), 0) AS HUGEINT) + sum(t)) // (2 * CAST(sum(t) AS HUGEINT)) AS DOUBLE) / 100
       END AS helpful_pct
FROM (
  SELECT CASE WHEN regexp_full_match(trim(star_rating, {B}), '[0-9]+') THEN TRY_CAST(trim(star_rating, {B}) AS INTEGER) END
           AS star_rating,
         CASE WHEN regexp_full_match(trim(helpful_votes, {B}), '[0-9]+') THEN TRY_CAST(trim(helpful_votes, {B}) AS BIGINT) END
           AS h,
         CASE WHEN regexp_full_match(trim(total_votes, {B}), '[0-9]+') THEN TRY_CAST(trim(total_votes, {B}) AS BIGINT) END AS t
  FROM bronze_reviews
) GROUP BY star_rating
"""

DUPLICATE_RATINGS_REPORT_SQL = """
SELECT product_id, customer_id, star_rating, review_date, company, CAST(count(*) AS BIGINT) AS copies
FROM ratings GROUP BY ALL HAVING count(*) >= 2
"""

RATING_PARSE_QUALITY_SQL = """
SELECT company, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE product_id IS NULL OR trim(product_id, {B}) = '') AS BIGINT) AS null_product,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customer,
       CAST(count(*) FILTER (WHERE star_rating IS NULL) AS BIGINT) AS null_rating,
       CAST(count(*) FILTER (WHERE review_date IS NULL) AS BIGINT) AS null_date,
       CAST(count(*) FILTER (WHERE star_rating < 1 OR star_rating > 5) AS BIGINT) AS rating_out_of_range
FROM ratings GROUP BY company
"""

PRODUCT_RATING_SUMMARY_SQL = """
SELECT product_id, company, CAST(count(*) AS BIGINT) AS rating_count,
       CAST(count(star_rating) AS BIGINT) AS rated_count, avg(star_rating) AS avg_rating,
       min(review_date) AS first_date, max(review_date) AS last_date
FROM ratings GROUP BY product_id, company
"""

RATING_DISTRIBUTION_SQL = """
SELECT company, star_rating, rating_count,
       CAST((20000 * CAST(rating_count AS HUGEINT) + total) // (2 * CAST(total AS HUGEINT)) AS DOUBLE) / 100 AS pct
FROM (
  SELECT company, star_rating, CAST(count(*) AS BIGINT) AS rating_count,
         sum(count(*)) OVER (PARTITION BY company) AS total
  FROM ratings GROUP BY company, star_rating
)
"""

DAILY_RATING_COUNTS_SQL = """
SELECT company, review_date, CAST(count(*) AS BIGINT) AS rating_count,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products_rated
FROM ratings GROUP BY company, review_date
"""

CALENDAR_COVERAGE_SQL = """
SELECT company, min(review_date) AS first_date, max(review_date) AS last_date,
       CAST(count(DISTINCT review_date) AS BIGINT) AS rated_days,
       CAST(date_diff('day', min(review_date), max(review_date)) + 1 - count(DISTINCT review_date) AS BIGINT)
         AS missing_days
FROM ratings WHERE review_date IS NOT NULL GROUP BY company
"""

CUSTOMER_ACTIVITY_DISTRIBUTION_SQL = """
SELECT company, ratings_per_customer, CAST(count(*) AS BIGINT) AS customers FROM (
  SELECT company, customer_id, CAST(count(*) AS BIGINT) AS ratings_per_customer
  FROM ratings WHERE customer_id IS NOT NULL GROUP BY company, customer_id
) GROUP BY company, ratings_per_customer
"""

SHARED_TITLE_RATING_GAP_SQL = """
WITH shared AS (
  SELECT title FROM movies WHERE title IS NOT NULL GROUP BY title
  HAVING count(*) FILTER (WHERE company = 'Amazon') > 0 AND count(*) FILTER (WHERE company = 'Netflix') > 0
),
k AS (SELECT DISTINCT m.title, m.product_id, m.company FROM movies m JOIN shared s ON m.title = s.title),
x AS (
  SELECT k.title, k.company, r.star_rating, r.product_id AS rated
  FROM k LEFT JOIN ratings r ON r.product_id = k.product_id AND r.company = k.company
)
-- body
SELECT title,
       CAST(count(rated) FILTER (WHERE company = 'Amazon') AS BIGINT) AS amazon_count,
       avg(star_rating) FILTER (WHERE company = 'Amazon') AS amazon_avg,
       CAST(count(rated) FILTER (WHERE company = 'Netflix') AS BIGINT) AS netflix_count,
       avg(star_rating) FILTER (WHERE company = 'Netflix') AS netflix_avg,
       avg(star_rating) FILTER (WHERE company = 'Amazon') - avg(star_rating) FILTER (WHERE company = 'Netflix')
         AS avg_gap
FROM x GROUP BY title
"""

STAR_JOINED_SQL = """
WITH g AS (
  SELECT p.company, p.product_id, p.title, f.star_rating, t.year, t.month, t.quarter, t.day_of_week, t.day_name
  FROM rating_fact f JOIN product_dim p ON f.product_surrogate_key = p.surrogate_key
  JOIN time_dim t ON f.time_surrogate_key = t.surrogate_key
)
-- body
"""

MONTHLY_RATING_VOLUME_SQL = STAR_JOINED_SQL + """
SELECT company, year, month, CAST(count(*) AS BIGINT) AS rating_count, avg(star_rating) AS avg_rating,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products_rated
FROM g GROUP BY company, year, month
"""

RATINGS_BY_WEEKDAY_SQL = STAR_JOINED_SQL + """
SELECT company, day_of_week, day_name, CAST(count(*) AS BIGINT) AS rating_count, avg(star_rating) AS avg_rating
FROM g GROUP BY company, day_of_week, day_name
"""

QUARTERLY_AVERAGE_RATING_SQL = STAR_JOINED_SQL + """
SELECT company, year, quarter, rating_count, avg_rating,
       avg_rating - lag(avg_rating) OVER (PARTITION BY company ORDER BY year, quarter) AS change
FROM (
  SELECT company, year, quarter, CAST(count(*) AS BIGINT) AS rating_count, avg(star_rating) AS avg_rating
  FROM g GROUP BY company, year, quarter
)
"""

TOP_TITLES_PER_REVIEW_YEAR_SQL = STAR_JOINED_SQL + """
SELECT company, year, title, rating_count FROM (
  SELECT company, year, title, CAST(count(*) AS BIGINT) AS rating_count,
         row_number() OVER (PARTITION BY company, year ORDER BY count(*) DESC, title ASC NULLS FIRST) AS rk
  FROM g GROUP BY company, year, title
) WHERE rk <= 5
"""
