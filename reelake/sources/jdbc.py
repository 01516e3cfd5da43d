"""Publishing the star schema to a relational database over JDBC.

Reads are split over `numPartitions` ranges of a numeric key. Writes go out from the
executors in parallel batches. Spark's JDBC writer can only insert, so changed dimension rows
are written to a staging table and applied with one set-based statement; the values always travel
as rows, never inside SQL text. Every publish is safe to rerun: the diff is taken against
what the database holds at the start, so rows a stopped run already wrote are not written
again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelake.operators.keys import assign_keys
from reelake.plans.warehouse import (
    NATURAL_KEY,
    build_calendar,
    diff_product_dimension,
    incoming_products,
    load_rating_fact,
    load_time_dimension,
)
from reelake.schemas import PRODUCT_DIM, TIME_DIM


# The character around identifiers in each supported dialect.
QUOTES = {"standard": '"', "mysql": "`"}


def quote(name: str, q: str = '"') -> str:
    """A quoted SQL identifier."""
    return q + name.replace(q, q + q) + q


def update_sql(target: str, staging: str, keys: Sequence[str], columns: Sequence[str], dialect: str = "standard") -> str:
    """The statement that overwrites `columns` of target rows matched on `keys` by staging rows.

    Keys match null-safely, as the diff matches them. MySQL has no MERGE and takes a joined
    UPDATE; other databases take the standard MERGE.
    """
    name = lambda n: quote(n, QUOTES[dialect])
    sets = ", ".join(f"t.{name(c)} = s.{name(c)}" if dialect == "mysql" else f"{name(c)} = s.{name(c)}" for c in columns)
    equal = "<=>" if dialect == "mysql" else "IS NOT DISTINCT FROM"
    on = " AND ".join(f"t.{name(k)} {equal} s.{name(k)}" for k in keys)
    if dialect == "mysql":
        return f"UPDATE {name(target)} t JOIN {name(staging)} s ON {on} SET {sets}"
    return f"MERGE INTO {name(target)} t USING {name(staging)} s ON {on} WHEN MATCHED THEN UPDATE SET {sets}"


def execute(spark: SparkSession, url: str, sql: str, props: dict[str, str]) -> int:
    """Run one statement on the database from the driver through the JVM's JDBC API."""
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in props.items():
        info.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        n = stmt.executeUpdate(sql)
        conn.commit()
        return n
    finally:
        conn.close()


def read_partitioned(
    spark: SparkSession, url: str, table: str, props: dict[str, str], column: str, num_partitions: int = 8,
    dialect: str = "standard",
) -> DataFrame:
    """A whole table, read in `num_partitions` parallel ranges of numeric `column`."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({quote(column, QUOTES[dialect])}) AS lo, MAX({quote(column, QUOTES[dialect])}) AS hi FROM {quote(table, QUOTES[dialect])}) b", properties=props
    ).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, quote(table, QUOTES[dialect]), properties=props)
    return spark.read.jdbc(
        url,
        quote(table, QUOTES[dialect]),
        column=column,
        lowerBound=int(bounds[0]),
        upperBound=int(bounds[1]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def append(
    df: DataFrame, url: str, table: str, props: dict[str, str], batchsize: int = 10_000, dialect: str = "standard"
) -> None:
    """Insert rows from the executors in batches of `batchsize`."""
    df.write.jdbc(url, quote(table, QUOTES[dialect]), mode="append", properties={**props, "batchsize": str(batchsize)})


def publish_product_dimension(
    spark: SparkSession, url: str, table: str, movies: DataFrame, props: dict[str, str], staging: str | None = None,
    dialect: str = "standard",
) -> DataFrame:
    """Upsert the silver catalog into the database's product dimension; return the table read back."""
    stored = read_partitioned(spark, url, table, props, "surrogate_key", dialect=dialect)
    diff = diff_product_dimension(incoming_products(movies), stored).checkpoint()
    staging = staging or f"{table}_staging"
    updates = diff.where(F.col("action") == "update").select(*NATURAL_KEY, "title", "year_released")
    updates.write.jdbc(url, quote(staging, QUOTES[dialect]), mode="overwrite", properties={**props, "batchsize": "10000"})
    execute(spark, url, update_sql(table, staging, NATURAL_KEY, ["title", "year_released"], dialect), props)
    inserts = diff.where(F.col("action") == "insert").select(*NATURAL_KEY, "year_released", "title")
    start = stored.select(F.max("surrogate_key")).scalar()
    append(assign_keys(inserts, NATURAL_KEY, start).select(*PRODUCT_DIM.fieldNames()), url, table, props, dialect=dialect)
    return read_partitioned(spark, url, table, props, "surrogate_key", dialect=dialect)


def publish_time_dimension(
    spark: SparkSession, url: str, table: str, props: dict[str, str], dialect: str = "standard"
) -> DataFrame:
    """Add the calendar days the database's time dimension lacks; return the table read back."""
    stored = read_partitioned(spark, url, table, props, "surrogate_key", dialect=dialect)
    full = load_time_dimension(build_calendar(spark), stored)
    missing = full.join(stored.select("calendar_date"), "calendar_date", "left_anti").select(*TIME_DIM.fieldNames())
    append(missing, url, table, props, dialect=dialect)
    return read_partitioned(spark, url, table, props, "surrogate_key", dialect=dialect)


def publish_rating_fact(
    spark: SparkSession,
    url: str,
    fact_table: str,
    product_table: str,
    time_table: str,
    ratings: DataFrame,
    props: dict[str, str],
    mode: str = "overwrite",
    dialect: str = "standard",
) -> DataFrame:
    """Load the fact against the published dimensions; replace the table, or append with mode='append'."""
    p = read_partitioned(spark, url, product_table, props, "surrogate_key", dialect=dialect)
    t = read_partitioned(spark, url, time_table, props, "surrogate_key", dialect=dialect)
    fact = load_rating_fact(ratings, p, t)
    opts = {**props, "batchsize": "10000", "truncate": "true"}
    fact.write.jdbc(url, quote(fact_table, QUOTES[dialect]), mode=mode, properties=opts)
    return spark.read.jdbc(url, quote(fact_table, QUOTES[dialect]), properties=props)
