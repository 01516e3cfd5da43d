"""Lasting surrogate keys for new dimension rows, assigned without a single-task numbering.

New rows are spread over a fixed number of hash buckets of their natural key and numbered
inside each bucket in natural-key order; each bucket's offset is the total size of the
buckets before it (a table of at most `buckets` rows). Keys then continue above the stored
maximum. The numbering depends only on the natural keys, not on partitioning, so a rerun
over the same input gives the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_keys(
    new_rows: DataFrame,
    natural_key: Sequence[str],
    start_after: Column,
    key_name: str = "surrogate_key",
    buckets: int = 256,
) -> DataFrame:
    """Give each row of `new_rows` a distinct BIGINT key greater than `start_after`.

    `start_after` is a scalar Column (for example the stored maximum as a scalar subquery);
    rows must be unique on `natural_key`.
    """
    b = F.pmod(F.xxhash64(*[F.col(c) for c in natural_key]), F.lit(buckets))
    x = new_rows.withColumn("_bucket", b)
    inner = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in natural_key])
    x = x.withColumn("_n", F.row_number().over(inner))
    sizes = x.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    keyed = x.join(F.broadcast(offsets), "_bucket")
    base = F.coalesce(start_after, F.lit(0)).cast("bigint")
    return keyed.withColumn(key_name, (base + F.col("_offset") + F.col("_n")).cast("bigint")).drop(
        "_bucket", "_n", "_offset"
    )
