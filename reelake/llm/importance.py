"""Choosing documents that resemble a target, by importance resampling.

Texts are bags of hashed word runs. For each hash bucket the corpus and the target are counted,
and the bucket's gain is the logarithm of how much more common it is in the target. A document
weighs as much as the mean gain of its runs, read from one array of all buckets. Adding Gumbel
noise to the weights and taking the largest sums draws documents without replacement, each as
likely as its weight says.

The largest sums are found by parallel sorting by regular sampling: every task sorts its own
rows and gives regularly spaced ones as samples, the samples' quantiles cut the order into
segments of similar size, each segment is merged in one task, and counts of the segments before
it give its rows their exact ranks.
"""

from __future__ import annotations

import bisect
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelake.llm.common import read_table, written

BUCKETS = 10_000
LONGEST_RUN = 2
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
SAMPLES = 32  # regular samples for each segment
_KNOWN_RUNS = 500_000
# A word is a run of ASCII letters and digits and of characters beyond ASCII.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


class _Buckets(dict):
    """The bucket of each word run, kept for the runs seen lately."""

    def __init__(self, n: int):
        self.n = n

    def __missing__(self, run: bytes) -> int:
        if len(self) >= _KNOWN_RUNS:
            self.clear()
        self[run] = bucket = zlib.crc32(run) % self.n
        return bucket


def run_buckets(text: bytes | None, known: _Buckets, longest_run: int) -> tuple[np.ndarray, int]:
    """The bucket of every run of up to `longest_run` words of a text, and its number of words."""
    words = (text or b"").translate(_WORDS).split()
    found = list(map(known.__getitem__, words))
    for size in range(2, longest_run + 1):
        found += [known[b" ".join(words[i : i + size])] for i in range(len(words) - size + 1)]
    return np.array(found, np.int64), len(words)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest_run: int = LONGEST_RUN) -> np.ndarray:
    """How many word runs of the column `text` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(run_buckets(text.as_py(), known, longest_run)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's smoothed share of the target over that of the corpus."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array(
        [math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n)))) for s, t in zip(corpus.tolist(), target.tolist())],
        np.int64,
    )


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest_run: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score): `score` is the weight with repeatable noise.

    NULL and empty texts weigh 0. Rows without a doc_id have no score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Buckets(len(shared.value))
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found, n_words = run_buckets(text.as_py(), known, longest_run)
                rows.append((n_words, len(found), int(shared.value[found].sum()) // len(found) if len(found) else 0))
            columns = list(zip(*rows)) or [()] * 3
            yield pa.record_batch([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "n_words", "n_features", "weight"])

    @F.pandas_udf("long")
    def noise(hashes: pd.Series) -> pd.Series:
        return hashes.map(lambda h: None if h is None else math.floor(-1000 * math.log(-math.log((int(h, 16) + 0.5) / 2**32)))).astype("Int64")

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    weighed = rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    digest = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8)
    return weighed.withColumn("score", F.col("weight") + noise(digest))


def exact_ranks(rows: DataFrame, keys: list[str], name: str = "rank") -> DataFrame:
    """`rows` with their place in the ascending order of `keys`, whole numbers without NULLs.

    Places run from 1 without gaps. Rows with equal keys get different places. No task holds more
    than a segment's rows, about as many as an even share, unless one key repeats more often.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    step = max(1, rows.count() // (parts * SAMPLES))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skip = step // 2
        for batch in batches:
            yield batch.take(pa.array(range(skip, batch.num_rows, step), pa.int64()))
            skip = (skip - batch.num_rows) % step

    key_schema = ", ".join(f"{k} long" for k in keys)
    runs = rows.select(*(F.col(k).cast("long") for k in keys)).sortWithinPartitions(*keys)
    samples = sorted(tuple(r) for r in runs.mapInArrow(sample, key_schema).collect())
    cuts = samples[SAMPLES::SAMPLES]

    @F.pandas_udf("int")
    def segment(*columns: pd.Series) -> pd.Series:
        return pd.Series([bisect.bisect_right(cuts, key) for key in zip(*columns)], dtype="int32")

    dealt = written(rows.withColumn("_segment", segment(*(F.col(k).cast("long") for k in keys))), "segments")
    sizes = np.zeros(len(cuts) + 2, np.int64)
    for r in dealt.groupBy("_segment").count().collect():
        sizes[r["_segment"] + 1] = r["count"]
    before, names = np.cumsum(sizes), [*rows.columns, name]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, given = -1, 0
        for batch in batches:
            segments = batch.column(batch.num_columns - 1).to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(np.diff(segments)) + 1, [len(segments)]]) if len(segments) else np.zeros(1, int)
            ranks = np.empty(len(segments), np.int64)
            for a, b in zip(starts[:-1], starts[1:]):
                given = given if segments[a] == last else 0
                last = segments[a]
                ranks[a:b] = before[last] + given + np.arange(1, b - a + 1)
                given += b - a
            yield pa.record_batch([*batch.columns[:-1], pa.array(ranks)], names)

    merged = dealt.repartitionById(len(cuts) + 1, F.col("_segment")).sortWithinPartitions("_segment", *keys)
    return merged.mapInArrow(number, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + f", {name} long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    longest_run: int = LONGEST_RUN,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Draws `percent` of the documents (doc_id, text), the more likely the more they resemble `target` (text).

    Returns doc_id, n_features, weight, score and rank for every row. Only documents of at least
    `least_words` words take part, and `percent` is of those. `rank` orders the drawn documents
    by score, ties by doc_id, and is NULL for the others. Rows without a doc_id are never drawn.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest_run), bucket_counts(target, buckets, longest_run))
    weighed = written(weigh_documents(docs, gains, longest_run, seed), "weighed-documents")
    takes_part = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    candidates = weighed.where(takes_part)
    drawn = candidates.count() * percent // 100
    ordered = exact_ranks(candidates.withColumn("_least", -F.col("score")), ["_least", "doc_id"])
    out = ["doc_id", "n_features", "weight", "score"]
    ranked = ordered.select(*out, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    return ranked.unionByName(weighed.where(~takes_part).select(*out, F.lit(None).cast("long").alias("rank")))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's single words."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), longest_run=1)
