"""Operators against brute-force definitions."""

from __future__ import annotations

import collections

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelake.operators.keys import assign_keys
from reelake.operators.ranking import repeatable_choice, top_k_per_group


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_repeatable_choice_equals_ranking_every_row(spark):
    df = spark.range(30000).select(
        (F.col("id") % 3).cast("string").alias("g"), (F.col("id") % 577).alias("a"), (F.col("id") % 7).alias("b")
    )
    order = Window.partitionBy("g").orderBy(F.xxhash64(F.lit(17), "a", "b"), "a", "b")
    ranked = df.withColumn("r", F.row_number().over(order))
    for n in (0, 1, 9, 2500, 10000, 20000):
        want = bag(ranked.where(F.col("r") <= n).drop("r"))
        assert bag(repeatable_choice(df, ["g"], ["a", "b"], n, bucket_bits=5)) == want


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("x", 3), ("x", 1), ("x", 2), ("y", 5), ("y", None)], "g string, v int")
    got = bag(top_k_per_group(df, ["g"], [F.desc_nulls_last("v")], 2))
    assert got == collections.Counter([("x", 3), ("x", 2), ("y", 5), ("y", None)])


def test_assign_keys_distinct_above_start_and_stable(spark):
    rows = [(f"p{i}", "c" if i % 2 else "d") for i in range(500)] + [(None, "c")]
    df = spark.createDataFrame(rows, "product_id string, company string")
    keyed = [
        {(r.product_id, r.company): r.surrogate_key for r in assign_keys(df.repartition(p), ["product_id", "company"], F.lit(1000), buckets=7).collect()}
        for p in (1, 9)
    ]
    assert keyed[0] == keyed[1]
    keys = sorted(keyed[0].values())
    assert keys == list(range(1001, 1001 + len(rows)))
