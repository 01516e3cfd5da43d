"""Estimates stay within their stated error against exact answers over the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelake.plans import reports as r
from reelake.plans.lake import Lake


def test_estimates_against_exact(spark, data_root):
    ratings = Lake.read(spark, f"{data_root}/sf0.01").ratings.cache()
    exact = {row.company: row.n for row in ratings.groupBy("company").agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx = {row.company: row.approx_customers for row in r.approx_distinct_reviewers(ratings).collect()}
    for company, n in exact.items():
        assert abs(approx[company] - n) <= 0.05 * n

    dated = ratings.where(F.col("review_date").isNotNull())
    for row in r.approx_rating_date_quantiles(ratings).collect():
        days = dated.where(F.col("company") == row.company)
        n = days.count()
        for value, q in ((row.median_date, 0.5), (row.p90_date, 0.9)):
            below = days.where(F.col("review_date") < value).count()
            upto = days.where(F.col("review_date") <= value).count()
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n

    totals = {row.company: row.n for row in ratings.groupBy("company").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = ratings.where(F.col("product_id").isNotNull()).groupBy("company", "product_id").count().collect()
    heavy = {(row.company, row.product_id): row.approx_count for row in r.approx_heavy_products(ratings).collect()}
    for row in counts:
        share = row["count"] / totals[row.company]
        key = (row.company, row.product_id)
        if share >= 0.01:
            assert key in heavy and abs(heavy[key] - row["count"]) <= 0.001 * totals[row.company]
        if share < 0.009:
            assert key not in heavy
    ratings.unpersist()
