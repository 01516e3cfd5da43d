"""What the text operators share: words, tables, the test fold and samples to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelake.session import written

__all__ = ["WORD_PATTERN", "free_name", "in_test_fold", "labelled_sample", "limit_batches", "most_frequent", "read_table", "written"]

# A word is a run of anything but the six ASCII white-space characters; `bytes.split()`
# without arguments cuts at exactly the same characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def limit_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Lets at most `rows` rows go to a Python worker at once, for this session from now on.

    Documents take kilobytes each. Spark's default of 10,000 rows makes batches of a hundred
    megabytes, which both sides hold several times over. A smaller limit of the session stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `df` has it, in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_test_fold(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, label: str, per_class: int) -> list[tuple[str, object]]:
    """(text, label) of at most `per_class` documents of each label, chosen by a hash.

    `docs` holds doc_id, text and the label column; rows without a text, label or doc_id are
    left out, and rows that share both id and label give one example. The sample is meant to
    fit a model on Spark's driver: its size depends on `per_class` and not on the corpus.
    """
    usable = docs.where(F.col(label).isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    ids = written(usable.select("doc_id", label).distinct(), "labelled-ids")
    # The wanted ids are those with the least hashes. A limit that follows from the label's
    # count lets through a few more (six standard deviations), so no task ranks a whole label.
    counts = ids.groupBy(label).agg(F.count(F.lit(1)).alias("_rows"))
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    limit = per_class + 6 * per_class**0.5 + 20
    low = ids.join(F.broadcast(counts), label).where(place * F.col("_rows") <= limit)
    by_label: dict[object, list] = {}
    for r in low.select("doc_id", label, F.xxhash64("doc_id").alias("_hash")).collect():
        by_label.setdefault(r[label], []).append((r._hash, r.doc_id))
    chosen = {(doc_id, value) for value, found in by_label.items() for _, doc_id in sorted(found)[:per_class]}
    if not chosen:
        return []
    texts = usable.where(F.col("doc_id").isin([doc_id for doc_id, _ in chosen])).groupBy("doc_id", label).agg(F.min("text").alias("text"))
    return [(r.text, r[label]) for r in sorted(texts.collect(), key=lambda r: (r.doc_id, r.text)) if (r.doc_id, r[label]) in chosen]


def most_frequent(counted: DataFrame, limit: int) -> DataFrame:
    """The rows with the greatest `n`, at most `limit`; rows of similar `n` are taken or left together.

    Counts are grouped on a scale of eight steps for each doubling, so no task ranks the rows.
    """
    step = F.floor(F.log2("n") * 8)
    least, taken = None, 0
    for r in sorted(counted.groupBy(step.alias("step")).count().collect(), key=lambda r: -r.step):
        taken += r["count"]
        if taken > limit:
            break
        least = r.step
    return counted.where(F.lit(False) if least is None else step >= least)
