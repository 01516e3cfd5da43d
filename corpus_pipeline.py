"""From raw documents to a training mix, stage by stage.

Each stage takes the documents that the one before kept and decides on all of them. `run`
writes every stage's documents to shared storage and reads them back, so that a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelake.llm.common import free_name, limit_batches, read_table, written
from reelake.llm.mixing import repeat_documents
from reelake.llm.near_duplicates import drop_near_duplicates
from reelake.llm.phrase_index import drop_contaminated
from reelake.llm.quality import keep_good_documents
from reelake.llm.repeated_passages import cut_repeated_passages


def drop_bad_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality policy."""
    limit_batches(spark)
    return keep_good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    limit_batches(spark)
    return drop_near_duplicates(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; `n_chars` follows the new text.

    A document of which nothing is left goes.
    """
    limit_batches(spark)
    name = free_name(docs, "_cut")
    x = cut_repeated_passages(docs, name=name)
    text = F.col(name)["text"]
    left = x.where((F.col(name)["n_removed"] == 0) | text.rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return left.select(*[new[c].alias(c) if c in new else F.col(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    limit_batches(spark)
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents as often as their source's weight asks, numbered by `copy`."""
    return repeat_documents(docs)


STAGES = [
    ("quality", drop_bad_quality),
    ("near_duplicates", drop_copies),
    ("repeated_passages", cut_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
