"""Top-k and repeatable row choice per group.

`top_k_per_group` filters a `row_number` window with `<= k`. For small k (up to
`spark.sql.optimizer.windowGroupLimitThreshold`, 1000 by default) Spark plans that as a partial
`WindowGroupLimit` before the shuffle, so each map task forwards at most k rows per group and
no group, however large, lands whole on one task. `repeatable_choice` serves any n without
that limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank: str | None = None) -> DataFrame:
    """The first `k` rows of each group under `order`; `order` must be a total order for ties.

    `rank` names a column for the place of each row, from 1.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    top = df.withColumn(rank or "_rank", F.row_number().over(w)).where(F.col(rank or "_rank") <= k)
    return top if rank else top.drop("_rank")


def repeatable_choice(
    df: DataFrame, groups: Sequence[str], columns: Sequence[str], n: int, seed: int = 17, bucket_bits: int = 20
) -> DataFrame:
    """At most `n` rows per group: those first in (hash of the row's values, the values) order.

    The choice depends only on the data, so it is the same on every rerun and at every
    partition count; identical rows are interchangeable, so a repeated row is kept at most as
    often as it occurs. Exact for any n without ranking a whole group on one task: a
    per-group histogram of the top `bucket_bits` hash bits (a small table) finds the bucket in
    which the running count reaches n; rows of earlier buckets are all kept and only that one
    bucket's rows are ranked.

    `groups` must be non-empty and of low cardinality (such as the company): the cut table,
    one row per group, is broadcast.
    """
    if not groups:
        raise ValueError("repeatable_choice needs at least one grouping column")
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    x = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - bucket_bits))
    counts = x.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    running = counts.withColumn("_cum", F.sum("_c").over(upto))
    first_full = running.where(F.col("_cum") >= n).groupBy(*groups).agg(
        F.min(F.struct("_b", (F.lit(n) - F.col("_cum") + F.col("_c")).alias("_need"))).alias("_cut")
    )
    cut = first_full.select(*groups, F.col("_cut._b").alias("_cut_b"), F.col("_cut._need").alias("_need"))
    j = x.join(F.broadcast(cut), list(groups), "left")
    below = j.where(F.col("_cut_b").isNull() | (F.col("_b") < F.col("_cut_b")))
    edge = j.where(F.col("_b") == F.col("_cut_b"))
    order = [F.col("_h")] + [F.col(c).asc_nulls_first() for c in columns]
    ranked = edge.withColumn("_r", F.row_number().over(Window.partitionBy(*groups, "_b").orderBy(*order)))
    edge_kept = ranked.where(F.col("_r") <= F.col("_need")).drop("_r")
    return below.unionByName(edge_kept).drop("_h", "_b", "_cut_b", "_need")
