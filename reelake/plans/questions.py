"""The analytical questions, each written once for the lake and for the star schema.

A question sees a *catalog* (rows with company, product_id, title, year_released and the key
columns) and *ratings* (rows with the key columns, customer_id, star_rating and, where
needed, review_date). Ratings belong to the catalog rows with equal key:

* lake: key (product_id, company) joins silver ratings to the silver catalog;
* star: key (product_key,) joins fact rows to product dimension rows;
* id-only join: key (product_id,) ignores the company, so an id listed by both providers
  collects both providers' ratings.

Ratings are the large side and are skewed (one product owns a tenth of them), so every
question first reduces ratings by key with a partial (map-side) aggregation and only then
joins the much smaller catalog. A key listed twice in the catalog multiplies its ratings, as
a plain join would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelake.functions.numeric import exact_product, half_up_percent, half_up_ratio
from reelake.functions.text import normalized_title
from reelake.operators.ranking import top_k_per_group
from reelake.plans.lake import AMAZON, NETFLIX

LAKE_KEY = ("product_id", "company")
ID_KEY = ("product_id",)
STAR_KEY = ("product_key",)


def _cols(*groups: Sequence[str]) -> list[str]:
    out: list[str] = []
    for g in groups:
        for c in g:
            if c not in out:
                out.append(c)
    return out


def _of_company(ratings: DataFrame, key: Sequence[str], company: str) -> DataFrame:
    """Ratings that can join `company`'s catalog rows: when the key holds the company, filter
    on it up front so other providers' feeds are never read."""
    return ratings.where(F.col("company") == company) if "company" in key else ratings


def _distinct_products(key: Sequence[str]):
    """Distinct product ids among rows that are unique per key within each output group.

    After ratings reduced by key are joined to `catalog_multiplicity`, a key holding
    product_id leaves one row per product in every group, so a plain count suffices; a
    surrogate key can map two keys to one product id, so it needs a distinct count.
    """
    return F.count("product_id") if "product_id" in key else F.count_distinct("product_id")


def catalog_multiplicity(catalog: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per (key, product_id, company) with m = number of catalog rows carrying it."""
    return catalog.groupBy(*_cols(key, ["product_id", "company"])).agg(F.count(F.lit(1)).alias("m"))


# ---------------------------------------------------------------- catalog-only questions


def catalog_size(catalog: DataFrame) -> DataFrame:
    """Catalog rows per company (rows, not distinct titles)."""
    return catalog.groupBy("company").agg(F.count(F.lit(1)).alias("movie_count")).select("movie_count", "company")


def catalog_overlap(catalog: DataFrame, base: str = AMAZON, other: str = NETFLIX) -> DataFrame:
    """Distinct base titles also carried by `other`, all distinct base titles, and the percentage.

    One aggregation by title marks which companies carry it; titles compare byte for byte.
    """
    t = (
        catalog.where(F.col("company").isin(base, other) & F.col("title").isNotNull())
        .groupBy("title")
        .agg(
            F.max(F.col("company") == base).alias("in_base"),
            F.max(F.col("company") == other).alias("in_other"),
        )
    )
    counts = t.agg(
        F.count_if(F.col("in_base") & F.col("in_other")).alias("shared_titles"),
        F.count_if(F.col("in_base")).alias("base_titles"),
    )
    return counts.select(
        F.col("shared_titles").cast("bigint").alias("shared_titles"),
        F.col("base_titles").cast("bigint").alias("base_titles"),
        half_up_percent(F.col("shared_titles"), F.col("base_titles")).alias("shared_pct"),
    )


def normalized_title_overlap(catalog: DataFrame, base: str = AMAZON, other: str = NETFLIX) -> DataFrame:
    """`catalog_overlap` after normalizing titles on both sides (case, format tags, editions).

    Shows how many shared titles the byte-exact comparison misses because one provider
    sells a title as 'Alpha [DVD]' or 'ALPHA (Widescreen Edition)'.
    """
    return catalog_overlap(catalog.withColumn("title", normalized_title("title")), base, other)


def release_year_histogram(catalog: DataFrame, company: str = NETFLIX) -> DataFrame:
    """Catalog rows per release year of one company; NULL years are one row."""
    return (
        catalog.where(F.col("company") == company)
        .groupBy("year_released")
        .agg(F.count(F.lit(1)).alias("movie_count"))
    )


def peak_release_year(catalog: DataFrame, company: str = NETFLIX) -> DataFrame:
    """The release year with the most catalog rows; ties go to the smallest year, NULL first."""
    h = release_year_histogram(catalog, company)
    return h.orderBy(F.desc("movie_count"), F.asc_nulls_first("year_released")).limit(1).select(
        "movie_count", "year_released"
    )


# ---------------------------------------------------------------- rating questions


def rating_comparison(rated: DataFrame, base: str = AMAZON, other: str = NETFLIX) -> DataFrame:
    """Mean rating of each company and the ratio of the unrounded means, all rounded half up.

    `rated` holds star_rating and company. Means and ratio are exact ratios of whole-number
    sums and counts; an empty mean or a zero divisor gives NULL.
    """

    def of(c: str, f):
        return f(F.when(F.col("company") == c, F.col("star_rating")))

    s = rated.agg(
        of(base, F.sum).alias("sb"),
        of(base, F.count).alias("cb"),
        of(other, F.sum).alias("so"),
        of(other, F.count).alias("co"),
    )
    return s.select(
        half_up_ratio(F.col("sb"), F.col("cb")).alias("base_avg"),
        half_up_ratio(F.col("so"), F.col("co")).alias("other_avg"),
        half_up_ratio(exact_product("sb", "co"), exact_product("cb", "so")).alias("avg_ratio"),
    )


def attach_company(ratings: DataFrame, catalog: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per-key rating sums and counts, repeated per catalog row, with the catalog's company.

    Used where company comes from the catalog (the star): ratings are reduced by key first, so
    the join sees one row per key rather than one per rating.
    """
    per = ratings.groupBy(*key).agg(F.sum("star_rating").alias("s"), F.count("star_rating").alias("c"))
    return per.join(catalog.select(*_cols(key, ["company"])), list(key))


def rating_comparison_by_catalog(
    catalog: DataFrame, ratings: DataFrame, key: Sequence[str], base: str = AMAZON, other: str = NETFLIX
) -> DataFrame:
    """`rating_comparison` counting only ratings that join the catalog, company from the catalog."""
    j = attach_company(ratings, catalog, key)

    def of(c: str, col: str):
        return F.sum(F.when(F.col("company") == c, F.col(col)))

    s = j.agg(of(base, "s").alias("sb"), of(base, "c").alias("cb"), of(other, "s").alias("so"), of(other, "c").alias("co"))
    return s.select(
        half_up_ratio(F.col("sb"), F.col("cb")).alias("base_avg"),
        half_up_ratio(F.col("so"), F.col("co")).alias("other_avg"),
        half_up_ratio(exact_product("sb", "co"), exact_product("cb", "so")).alias("avg_ratio"),
    )


def exclusive_titles(catalog: DataFrame, base: str, other: str, ignore_null_titles: bool = False) -> DataFrame:
    """Catalog rows of `base` whose title is NOT IN the titles of `other`.

    SQL three-valued logic: a NULL `other` title empties the result (unless
    `ignore_null_titles`), and a NULL `base` title never qualifies. Written as an anti join
    on distinct titles plus an EXISTS guard, which avoids the forced broadcast of Spark's
    null-aware anti join when catalogs are large.
    """
    others = catalog.where(F.col("company") == other).select("title")
    rows = catalog.where((F.col("company") == base) & F.col("title").isNotNull())
    excl = rows.join(others.where(F.col("title").isNotNull()).distinct(), "title", "left_anti")
    if not ignore_null_titles:
        excl = excl.where(~others.where(F.col("title").isNull()).exists())
    return excl


def exclusive_well_rated(
    catalog: DataFrame,
    ratings: DataFrame,
    key: Sequence[str],
    base: str,
    other: str,
    min_rating: int = 4,
    ignore_null_titles: bool = False,
) -> DataFrame:
    """Distinct (title, star_rating) pairs rated `min_rating` or more for titles only `base` has.

    One qualifying rating is enough; nothing is averaged. Sorted by rating descending, then
    title ascending; no limit.
    """
    excl = exclusive_titles(catalog, base, other, ignore_null_titles).select(*key, "title")
    good = _of_company(ratings, key, base).where(F.col("star_rating") >= min_rating)
    good = good.select(*key, "star_rating").distinct()
    pairs = excl.join(good, list(key)).select("title", "star_rating").distinct()
    return pairs.orderBy(F.desc("star_rating"), F.asc("title"))


def most_rated_titles(catalog: DataFrame, ratings: DataFrame, key: Sequence[str], k: int = 10) -> DataFrame:
    """The k titles per company with the most ratings; products sharing a title are pooled.

    Ties go to the smaller title, NULL first. Titles with no rating are left out.
    """
    n = ratings.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    rows = catalog.select(*_cols(key, ["company", "title"])).join(n, list(key))
    g = rows.groupBy("company", "title").agg(F.sum("n").alias("rating_count")).where(F.col("rating_count") > 0)
    top = top_k_per_group(g, ["company"], [F.desc("rating_count"), F.asc_nulls_first("title")], k)
    return top.select(F.col("rating_count").cast("bigint"), "title", "company")


def top_reviewers(catalog: DataFrame, ratings: DataFrame, key: Sequence[str], k: int = 5) -> DataFrame:
    """The k customers per company with the most ratings of cataloged products.

    products_rated counts distinct natural product ids. Ties go to the smaller customer id,
    NULL first.
    """
    per = ratings.groupBy(*_cols(key, ["customer_id"])).agg(F.count(F.lit(1)).alias("cnt"))
    j = per.join(catalog_multiplicity(catalog, key), list(key))
    g = j.groupBy("company", "customer_id").agg(
        F.sum(F.col("cnt") * F.col("m")).alias("rating_count"),
        _distinct_products(key).alias("products_rated"),
    )
    top = top_k_per_group(g, ["company"], [F.desc("rating_count"), F.asc_nulls_first("customer_id")], k)
    return top.select("customer_id", F.col("rating_count").cast("bigint"), "products_rated", "company")


def daily_activity(catalog: DataFrame, ratings: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per company and review date: joined rating rows and distinct products rated."""
    per = ratings.where(F.col("review_date").isNotNull()).groupBy(*_cols(key, ["review_date"])).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    j = per.join(catalog_multiplicity(catalog, key), list(key))
    return j.groupBy("company", "review_date").agg(
        _distinct_products(key).alias("products_rated"),
        F.sum(F.col("cnt") * F.col("m")).alias("rating_rows"),
    )


def latest_day_activity(catalog: DataFrame, ratings: DataFrame, key: Sequence[str]) -> DataFrame:
    """For every company at once: its latest rating date, products rated and ratings that day."""
    d = daily_activity(catalog, ratings, key)
    top = top_k_per_group(d, ["company"], [F.desc("review_date")], 1)
    return top.select(
        "company",
        F.col("review_date").alias("latest_date"),
        F.col("products_rated").cast("bigint"),
        F.col("rating_rows").cast("bigint"),
    )


def rated_on_latest_day(catalog: DataFrame, ratings: DataFrame, key: Sequence[str], company: str) -> DataFrame:
    """Distinct products of `company` rated on its latest rating date; 0 when it has none."""
    one = latest_day_activity(catalog.where(F.col("company") == company), _of_company(ratings, key, company), key)
    return one.agg(F.coalesce(F.max("products_rated"), F.lit(0)).cast("bigint").alias("products_rated"))


def best_on_latest_day(
    catalog: DataFrame, ratings: DataFrame, key: Sequence[str], company: str, k: int = 10
) -> DataFrame:
    """The k highest individual ratings of `company` on its latest rating date, with titles.

    Rating descending (NULL last), then title ascending (NULL first); titles may repeat.
    Ratings are first counted per (key, date, rating); the top groups are then expanded back
    to individual rows, so the answer equals sorting every joined rating row.
    """
    ratings = _of_company(ratings, key, company)
    per = ratings.where(F.col("review_date").isNotNull()).groupBy(*_cols(key, ["review_date", "star_rating"])).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    cat = catalog.where(F.col("company") == company).select(*_cols(key, ["title"]))
    j = per.join(cat, list(key))
    order = [F.desc("review_date"), F.desc_nulls_last("star_rating"), F.asc_nulls_first("title")]
    head = j.orderBy(*order).limit(k)
    # At most k rows: the window over all of them is a single tiny partition.
    latest = F.max("review_date").over(Window.partitionBy(F.lit(1)))
    on_day = head.withColumn("d", latest).where(F.col("review_date") == F.col("d"))
    rows = on_day.select("title", "star_rating", F.explode(F.array_repeat(F.lit(1), F.least("cnt", F.lit(k)).cast("int"))))
    return rows.orderBy(F.desc_nulls_last("star_rating"), F.asc_nulls_first("title")).limit(k).select(
        "title", "star_rating"
    )


# ---------------------------------------------------------------- reference SQL
# Each question in plain SQL over two views: `cat`, the catalog rows (product_id, title,
# year_released, company), and `j`, every rating row joined to every catalog row it belongs to
# (company, product_id, title, customer_id, star_rating, review_date). The *_VIEWS_SQL blocks
# define them for the lake, the id-only join and the star. Half-up rounding of n/d to 2
# decimals is spelled out in whole numbers: (200 n + d) // (2 d) / 100.

LAKE_VIEWS_SQL = """
cat AS (SELECT product_id, year_released, title, company FROM movies),
j AS (
  SELECT m.company, m.product_id, m.title, r.customer_id, r.star_rating, r.review_date
  FROM ratings r JOIN movies m ON r.product_id = m.product_id AND r.company = m.company
)
"""

ID_JOIN_VIEWS_SQL = """
cat AS (SELECT product_id, year_released, title, company FROM movies),
j AS (
  SELECT m.company, m.product_id, m.title, r.customer_id, r.star_rating, r.review_date
  FROM ratings r JOIN movies m ON r.product_id = m.product_id
)
"""

STAR_VIEWS_SQL = """
cat AS (SELECT product_id, year_released, title, company FROM product_dim),
j AS (
  SELECT p.company, p.product_id, p.title, f.customer_id, f.star_rating, t.calendar_date AS review_date
  FROM rating_fact f JOIN product_dim p ON f.product_surrogate_key = p.surrogate_key
  JOIN time_dim t ON f.time_surrogate_key = t.surrogate_key
)
"""


def _half_up(n: str, d: str, factor: int = 1) -> str:
    return (
        f"CASE WHEN ({d}) <> 0 THEN CAST((CAST({2 * factor * 100} AS HUGEINT) * ({n}) + ({d})) "
        f"// (2 * CAST(({d}) AS HUGEINT)) AS DOUBLE) / 100 END"
    )


CATALOG_SIZE_SQL = "SELECT CAST(count(*) AS BIGINT) AS movie_count, company FROM cat GROUP BY company"

CATALOG_OVERLAP_SQL = f"""
SELECT shared_titles, base_titles, {_half_up("shared_titles", "base_titles", 100)} AS shared_pct
FROM (
  SELECT (SELECT CAST(count(*) AS BIGINT)
          FROM (SELECT DISTINCT title FROM cat WHERE company = 'Amazon' AND title IS NOT NULL) a
          WHERE a.title IN (SELECT title FROM cat WHERE company = 'Netflix' AND title IS NOT NULL))
           AS shared_titles,
         (SELECT CAST(count(DISTINCT title) AS BIGINT) FROM cat WHERE company = 'Amazon') AS base_titles
)
"""


def _comparison_sql(source: str) -> str:
    return f"""
SELECT {_half_up("sa", "ca")} AS base_avg, {_half_up("so", "co")} AS other_avg,
       {_half_up("sa * co", "ca * so")} AS avg_ratio
FROM (
  SELECT sum(star_rating) FILTER (WHERE company = 'Amazon') AS sa,
         count(star_rating) FILTER (WHERE company = 'Amazon') AS ca,
         sum(star_rating) FILTER (WHERE company = 'Netflix') AS so,
         count(star_rating) FILTER (WHERE company = 'Netflix') AS co
  FROM {source}
)
"""


# The lake form counts every silver rating; the star form only ratings that joined the catalog.
RATING_COMPARISON_SQL = _comparison_sql("ratings")
STAR_RATING_COMPARISON_SQL = _comparison_sql("j")

PEAK_RELEASE_YEAR_SQL = """
SELECT CAST(count(*) AS BIGINT) AS movie_count, year_released FROM cat WHERE company = 'Netflix'
GROUP BY year_released ORDER BY movie_count DESC, year_released ASC NULLS FIRST LIMIT 1
"""

RELEASE_YEAR_HISTOGRAM_SQL = """
SELECT year_released, CAST(count(*) AS BIGINT) AS movie_count FROM cat WHERE company = 'Netflix'
GROUP BY year_released
"""


def _exclusive_sql(base: str, other: str, ignore_null: bool = False) -> str:
    extra = " AND title IS NOT NULL" if ignore_null else ""
    return f"""
SELECT DISTINCT title, star_rating FROM j
WHERE company = '{base}' AND title IS NOT NULL AND star_rating >= 4
  AND title NOT IN (SELECT title FROM cat WHERE company = '{other}'{extra})
ORDER BY star_rating DESC, title ASC
"""


NETFLIX_EXCLUSIVE_WELL_RATED_SQL = _exclusive_sql("Netflix", "Amazon")
AMAZON_EXCLUSIVE_WELL_RATED_SQL = _exclusive_sql("Amazon", "Netflix")
NETFLIX_EXCLUSIVE_IGNORE_NULL_TITLES_SQL = _exclusive_sql("Netflix", "Amazon", ignore_null=True)

MOST_RATED_TITLES_SQL = """
SELECT rating_count, title, company FROM (
  SELECT CAST(count(*) AS BIGINT) AS rating_count, title, company,
         row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, title ASC NULLS FIRST) AS rk
  FROM j GROUP BY company, title
) WHERE rk <= 10
"""

TOP_REVIEWERS_SQL = """
SELECT customer_id, rating_count, products_rated, company FROM (
  SELECT customer_id, company, CAST(count(*) AS BIGINT) AS rating_count,
         CAST(count(DISTINCT product_id) AS BIGINT) AS products_rated,
         row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, customer_id ASC NULLS FIRST) AS rk
  FROM j GROUP BY company, customer_id
) WHERE rk <= 5
"""


def _latest_sql(company: str) -> str:
    return f"""
SELECT CAST(count(DISTINCT product_id) AS BIGINT) AS products_rated
FROM j WHERE company = '{company}'
  AND review_date = (SELECT max(review_date) FROM j WHERE company = '{company}')
"""


def _best_sql(company: str) -> str:
    return f"""
SELECT title, star_rating FROM j
WHERE company = '{company}' AND review_date = (SELECT max(review_date) FROM j WHERE company = '{company}')
ORDER BY star_rating DESC NULLS LAST, title ASC NULLS FIRST LIMIT 10
"""


AMAZON_RATED_ON_LATEST_DAY_SQL = _latest_sql("Amazon")
NETFLIX_RATED_ON_LATEST_DAY_SQL = _latest_sql("Netflix")
AMAZON_BEST_ON_LATEST_DAY_SQL = _best_sql("Amazon")
NETFLIX_BEST_ON_LATEST_DAY_SQL = _best_sql("Netflix")

LATEST_DAY_ACTIVITY_SQL = """
SELECT j.company, d.latest_date, CAST(count(DISTINCT j.product_id) AS BIGINT) AS products_rated,
       CAST(count(*) AS BIGINT) AS rating_rows
FROM (SELECT company, max(review_date) AS latest_date FROM j GROUP BY company) d
JOIN j ON j.company = d.company AND j.review_date = d.latest_date
GROUP BY j.company, d.latest_date
"""

NORMALIZED_TITLE_OVERLAP_SQL = CATALOG_OVERLAP_SQL.replace(" cat ", " ncat ").replace(" cat\n", " ncat\n")
NORMALIZED_TITLE_VIEW_SQL = r"""
ncat AS (
  SELECT product_id, company,
         NULLIF(trim(regexp_replace(regexp_replace(regexp_replace(lower(title), '\[[^\]]*\]', ' ', 'g'),
                                                   '\([^)]*edition[^)]*\)', ' ', 'g'),
                                    '[ \t]+', ' ', 'g')), '') AS title
  FROM cat
)
"""
