"""Customers' taste, learned from their ratings by alternating least squares."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelake.operators.keys import assign_keys
from reelake.session import written

RANK, REGULARIZATION, ROUNDS, SEED = 4, 0.05, 15, 7


def split_latest(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All ratings but each customer's latest, and those latest ones.

    `ratings` holds one row per (customer_id, product_id), with review_date; of ratings on one
    day the greatest product_id is the latest. Customers with one rating keep it in the first.
    """
    latest = ratings.groupBy("customer_id").agg(F.max(F.struct("review_date", "product_id")).alias("_last"), F.count(F.lit(1)).alias("_n"))
    x = ratings.join(latest, "customer_id")
    is_latest = (F.col("_n") > 1) & (F.col("product_id") == F.col("_last.product_id"))
    return x.where(~is_latest).select(*ratings.columns), x.where(is_latest).select(*ratings.columns)


def predict_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each customer's latest rating beside what their and others' earlier ratings predict.

    Columns of the result: customer_id, product_id, star_rating, predicted. The model learns
    how ratings depart from the mean, which also stands for products without other ratings.
    """
    ratings = written(ratings, "ratings")
    earlier, latest = split_latest(ratings)
    customers = written(assign_keys(ratings.select("customer_id").distinct(), ["customer_id"], F.lit(0)), "customer-keys").toDF("customer_id", "user")
    products = written(assign_keys(ratings.select("product_id").distinct(), ["product_id"], F.lit(0)), "product-keys").toDF("product_id", "item")
    mean = earlier.agg(F.avg("star_rating")).first()[0]
    if mean is None:
        return latest.select("customer_id", "product_id", "star_rating", F.lit(None).cast("double").alias("predicted"))

    def keyed(df: DataFrame) -> DataFrame:
        return df.join(customers, "customer_id").join(products, "product_id")

    known = keyed(earlier.where("star_rating IS NOT NULL")).select("user", "item", (F.col("star_rating") - mean).alias("rating"))
    als = ALS(rank=RANK, regParam=REGULARIZATION, maxIter=ROUNDS, seed=SEED, coldStartStrategy="nan")
    guessed = als.fit(written(known, "known-ratings")).transform(keyed(latest))
    value = F.when(F.isnan("prediction"), mean).otherwise(F.least(F.greatest(F.col("prediction") + mean, F.lit(1.0)), F.lit(5.0)))
    return guessed.select("customer_id", "product_id", "star_rating", value.cast("double").alias("predicted"))
