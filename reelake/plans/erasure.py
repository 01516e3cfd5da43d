"""Erasing customers from every stored table, raw lines included.

A refresh rebuilds bronze, silver and star tables from the raw lines, so a customer who is only
deleted from the later tables comes back with it. Each table is therefore written anew, without
the requested customers, to a folder of its own; the tables that were read stay untouched until
their owner switches to the new ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelake.functions.text import digits_to_long
from reelake.plans.lake import AMAZON, NETFLIX
from reelake.sources.reviews import VIDEO_FRAGMENTS

REPORT = "layer string, table_name string, removed_rows bigint, kept_rows bigint"


@dataclass
class CustomerTable:
    """A table with customers in it: whose each row is, as a number, and under which company."""

    layer: str
    name: str
    rows: DataFrame
    customer_id: Column
    company: Column | None  # None: that of the row's product
    products: DataFrame | None = None  # (product_surrogate_key, _under)


def raw_rating_lines(lines: DataFrame) -> CustomerTable:
    """Raw block lines. Rejected lines belong to a customer too; header lines belong to none."""
    first_field = F.substring_index("line", ",", 1)
    owner = F.when(~F.col("line").contains(":"), digits_to_long(first_field))
    return CustomerTable("staging", "rating_lines", lines, owner, F.lit(NETFLIX))


def raw_review_rows(rows: DataFrame, fragments=VIDEO_FRAGMENTS) -> CustomerTable:
    """Raw reviews. Those in files of categories outside the lake belong to none of its customers."""
    in_lake = F.lit(False)
    for fragment in fragments:
        in_lake = in_lake | F.col("file_name").contains(fragment)
    return CustomerTable("staging", "review_rows", rows, F.when(in_lake, digits_to_long("customer_id")), F.lit(AMAZON))


def bronze_table(name: str, rows: DataFrame, company: str) -> CustomerTable:
    """A provider's parsed feed, whose customer_id is still text."""
    return CustomerTable("bronze", name, rows, digits_to_long("customer_id"), F.lit(company))


def silver_ratings(ratings: DataFrame) -> CustomerTable:
    """The ratings of all providers."""
    return CustomerTable("silver", "rating", ratings, F.col("customer_id"), F.col("company"))


def rating_facts(fact: DataFrame, product_dim: DataFrame) -> CustomerTable:
    """The rating fact, whose rows have the company of their product."""
    products = product_dim.groupBy(F.col("surrogate_key").alias("product_surrogate_key")).agg(F.min("company").alias("_under"))
    return CustomerTable("gold", "rating_fact", fact, F.col("customer_id"), None, products)


def _marked(table: CustomerTable, rows: DataFrame, requests: DataFrame) -> DataFrame:
    """`rows` with `_asked`, true where the row's customer is among the requests."""
    asked = requests.select(F.col("company").alias("_by"), F.col("customer_id").cast("long").alias("_who"), F.lit(True).alias("_asked")).distinct()
    owned = rows.withColumn("_owner", table.customer_id)
    if table.products is None:
        owned = owned.withColumn("_under", table.company)
    else:
        owned = owned.join(table.products, "product_surrogate_key", "left")
    marked = owned.join(asked, (F.col("_owner") == F.col("_who")) & (F.col("_under") == F.col("_by")), "left")
    return marked.select(*rows.columns, F.coalesce("_asked", F.lit(False)).alias("_asked"))


def erase_customers(spark: SparkSession, tables: list[CustomerTable], requests: DataFrame, root: str) -> DataFrame:
    """Writes each table without the requested customers to `root/layer/name`; returns a report.

    `requests` has company and customer_id; repeated requests count once, and requests with a
    NULL or of unknown customers remove nothing. The same number under another company is
    another customer. Rows without a customer stay. The written tables are read again: it is an
    error if a requested customer is still in one of them. The report has the columns layer,
    table_name, removed_rows and kept_rows.
    """
    report = []
    for table in tables:
        path = f"{root.rstrip('/')}/{table.layer}/{table.name}"
        _marked(table, table.rows, requests).where(~F.col("_asked")).drop("_asked").write.parquet(path)
        kept = spark.read.schema(table.rows.schema).parquet(path)
        n_kept, n_left = _marked(table, kept, requests).select(F.count(F.lit(1)), F.count_if("_asked")).first()
        if n_left:
            raise RuntimeError(f"{n_left} rows of requested customers are still in {path}")
        report.append((table.layer, table.name, table.rows.count() - n_kept, n_kept))
    return spark.createDataFrame(report, REPORT)
