"""The star schema derived from the lake and the stored dimension snapshots."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelake.plans.lake import Lake, materialized
from reelake.plans.warehouse import (
    build_calendar,
    load_rating_fact,
    load_time_dimension,
    time_lookup,
    upsert_product_dimension,
)


class Star:
    """Product and time dimensions loaded from the lake over stored snapshots, and the fact.

    With the lake's `materialize_root`, each dimension and the fact are written once on first
    use and read back, so dimensions are stored before the fact is loaded and every question
    sees the same surrogate keys.
    """

    def __init__(self, lake: Lake, product_snapshot_path: str, time_snapshot_path: str):
        self.lake = lake
        self.product_snapshot_path = product_snapshot_path
        self.time_snapshot_path = time_snapshot_path

    @classmethod
    def read(cls, spark: SparkSession, folder: str, **kw) -> "Star":
        """Lake from the raw line tables plus `product_dim_snapshot` and `time_dim_snapshot`."""
        return cls(
            Lake.read(spark, folder, **kw),
            f"{folder}/product_dim_snapshot.parquet",
            f"{folder}/time_dim_snapshot.parquet",
        )

    @property
    def _spark(self) -> SparkSession:
        return self.lake.raw.title_lines.sparkSession

    @cached_property
    def product_snapshot(self) -> DataFrame:
        return self._spark.read.parquet(self.product_snapshot_path)

    @cached_property
    def time_snapshot(self) -> DataFrame:
        return self._spark.read.parquet(self.time_snapshot_path)

    @cached_property
    def product_dim(self) -> DataFrame:
        df = upsert_product_dimension(self.lake.movies, self.product_snapshot)
        return materialized(df, self.lake.materialize_root, "product_dim")

    @cached_property
    def time_dim(self) -> DataFrame:
        df = load_time_dimension(build_calendar(self._spark), self.time_snapshot)
        return materialized(df, self.lake.materialize_root, "time_dim")

    @cached_property
    def rating_fact(self) -> DataFrame:
        df = load_rating_fact(self.lake.ratings, self.product_dim, self.time_dim)
        return materialized(df, self.lake.materialize_root, "rating_fact")

    def sql(self, text: str) -> DataFrame:
        """Run Spark SQL over views `movies`, `ratings`, `product_dim`, `time_dim` and `rating_fact`."""
        self.lake.register_views()
        self.product_dim.createOrReplaceTempView("product_dim")
        self.time_dim.createOrReplaceTempView("time_dim")
        self.rating_fact.createOrReplaceTempView("rating_fact")
        return self._spark.sql(text)

    # Views for the questions: key column `product_key` on both sides.

    @cached_property
    def catalog(self) -> DataFrame:
        return self.product_dim.withColumnRenamed("surrogate_key", "product_key")

    @cached_property
    def undated_ratings(self) -> DataFrame:
        """Fact rows keyed by product_key, for questions that need no date."""
        return self.rating_fact.withColumnRenamed("product_surrogate_key", "product_key")

    @cached_property
    def ratings(self) -> DataFrame:
        """Fact rows keyed by product_key, with the calendar date of their time key."""
        return self.undated_ratings.join(time_lookup(self.time_dim), "time_surrogate_key")
