"""What follows from who likes which titles: the standing of titles, and a catalog to start with.

Customers who like the same titles are alike for both questions. They are counted once as a
taste group, and each step works on the groups, which are far fewer than the ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelake.session import written

LIKED_FROM = 4
_PICKS_BETWEEN_WRITES = 10
_PICKS = "pick int, title string, fans long, new_fans long, total_fans long"


def title_fans(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """(company, customer_id, title): each title that a customer once rated with four stars or more.

    Titles are compared exactly. Rows without a title, product or customer are ignored and
    repeats count once.
    """
    liked = ratings.where((F.col("star_rating") >= LIKED_FROM) & F.col("customer_id").isNotNull())
    liked = liked.select("company", "product_id", "customer_id").distinct()
    titles = movies.where("title IS NOT NULL").select("company", "product_id", "title").distinct()
    return liked.join(titles, ["company", "product_id"]).select("company", "customer_id", "title").distinct()


def taste_groups(fans: DataFrame) -> DataFrame:
    """(company, titles, customers): how many customers like exactly these titles."""
    each = fans.groupBy("company", "customer_id").agg(F.sort_array(F.collect_list("title")).alias("titles"))
    return each.groupBy("company", "titles").agg(F.count(F.lit(1)).alias("customers"))


def title_authority(movies: DataFrame, ratings: DataFrame, rounds: int = 10) -> DataFrame:
    """Per company and title with a fan: its number of fans and its share of all standing.

    All titles start alike. In each round a customer gets the weights of the titles they like,
    and a title those of its fans. Only the weights of titles pass from round to round, as a table.
    Titles are numbered first, so that a round moves numbers alone, twice: to the titles' weights
    and to the tastes that sum them.
    """
    groups = written(taste_groups(title_fans(movies, ratings)).withColumn("taste", F.monotonically_increasing_id()), "taste-groups")
    likes = groups.select("taste", "customers", "company", F.explode("titles").alias("title"))
    titles = likes.groupBy("company", "title").agg(F.sum("customers").alias("fans")).withColumn("number", F.monotonically_increasing_id())
    titles = written(titles, "liked-titles")
    likes = written(likes.join(titles, ["company", "title"]).select("taste", "customers", "number"), "likes")
    weights = titles.select("number", F.lit(1.0).alias("weight"))
    for _ in range(rounds):
        weights = written(_next_weights(likes, weights), "title-weights")
    weighed = titles.join(weights, "number")
    total = weighed.groupBy("company").agg(F.sum("weight").alias("total"))
    return weighed.join(total, "company").select("company", "title", "fans", (F.col("weight") / F.col("total")).alias("authority"))


def _next_weights(likes: DataFrame, weights: DataFrame) -> DataFrame:
    """(number, weight) of each title after one more round."""
    taste = F.sum("weight").over(Window.partitionBy("taste"))
    summed = likes.join(weights, "number").select("number", (F.col("customers") * taste).alias("weight"))
    return summed.groupBy("number").agg(F.sum("weight").alias("weight"))


def launch_catalog(movies: DataFrame, ratings: DataFrame, size: int = 50) -> DataFrame:
    """The titles to start a service with: each pick adds the most customers who like none before it.

    Ties go to the first title in binary text order. A title of both companies is one title with
    the fans of both. Spark's driver sees one title for each pick.
    """
    spark = movies.sparkSession
    groups = left = written(taste_groups(title_fans(movies, ratings)), "taste-groups")
    picks: list[tuple[str, int]] = []
    recent: list[str] = []
    while len(picks) < size:
        if len(recent) == _PICKS_BETWEEN_WRITES:
            left, recent = written(_without(left, recent), "customers-left"), []
        counts = _without(left, recent).select(F.explode("titles").alias("title"), "customers").groupBy("title").agg(F.sum("customers").alias("n"))
        best = counts.orderBy(F.desc("n"), "title").first()
        if best is None:
            break
        picks.append((best.title, best.n))
        recent.append(best.title)

    chosen = [title for title, _ in picks]
    liked = groups.select(F.explode("titles").alias("title"), "customers").where(F.col("title").isin(chosen))
    fans = {r.title: r.fans for r in liked.groupBy("title").agg(F.sum("customers").alias("fans")).collect()}
    rows, total = [], 0
    for pick, (title, new) in enumerate(picks, 1):
        total += new
        rows.append((pick, title, fans[title], new, total))
    return spark.createDataFrame(rows, _PICKS)


def _without(groups: DataFrame, titles: list[str]) -> DataFrame:
    """The taste groups that like none of `titles`."""
    return groups.where(~F.arrays_overlap("titles", F.array(*map(F.lit, titles)))) if titles else groups
