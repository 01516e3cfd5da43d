import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelake.sources.versions import current_version, read_current, replace_table


def test_a_failed_write_leaves_the_old_version(spark, scratch):
    base = f"{scratch}/table"
    assert current_version(spark, base) is None
    with pytest.raises(FileNotFoundError):
        read_current(spark, base)
    replace_table(base, spark.range(5).withColumn("part", F.lit("a")), partition_by=["part"])
    old = read_current(spark, base)

    whole, broken = spark.range(100), spark.range(7).select(F.raise_error(F.lit("disk full")).cast("long").alias("id"))
    with pytest.raises(PySparkException):
        replace_table(base, whole, broken)
    assert len([f for f in os.listdir(base) if f.startswith("v")]) == 2, "the failed run has left a folder"
    assert read_current(spark, base).count() == 5

    path = replace_table(base, whole, spark.range(3))
    assert path == current_version(spark, base)
    assert read_current(spark, base).count() == 103
    assert old.count() == 5, "a reader that began before the switch can finish"


def test_a_second_writer_does_not_win_silently(spark, scratch):
    base = f"{scratch}/table"

    class Slow:
        """A part whose write takes so long that another run comes first."""

        sparkSession = spark

        def __getattr__(self, name):
            replace_table(base, spark.range(1))
            return getattr(spark.range(2), name)

    with pytest.raises(RuntimeError):
        replace_table(base, Slow())
    assert read_current(spark, base).count() == 1
