"""Removing passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the bytes of a text; where it falls below a limit at a word's end, a
chunk ends. Cuts depend only on the few bytes before them, so a passage is cut alike wherever
it stands, and an insertion moves no cut but its own. Adjoining chunks that together are long
enough to be a passage, and not a common phrase, form a window. Windows are compared by digest:
what is removed lies in a window that one earlier document holds as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelake.llm.bitmaps import key_bitmap, may_hold, split_by_keys
from reelake.llm.common import read_table, written

WORDS_PER_CHUNK = 5
MIN_WORDS = 12
_GEAR = np.random.default_rng(5).integers(0, 1 << 32, 256, dtype=np.uint32)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def chunk_starts(text: bytes, words_per_chunk: int = WORDS_PER_CHUNK) -> np.ndarray:
    """Start of each chunk of a non-empty text, and the text's end.

    A chunk may start after white space, or at a character of three or more bytes, since such
    scripts often part no words.
    """
    b = np.frombuffer(text, np.uint8)
    h = _GEAR[b]
    for reach in (1, 2, 4, 8):  # each byte's hash then covers the 16 bytes up to it
        h[reach:] = h[reach:] + (h[:-reach] << np.uint32(reach))
    low = (h * np.uint32(0x9E3779B1)) < np.uint32(0xFFFFFFFF // words_per_chunk)
    may_cut = _SPACE[b[:-1]] & ~_SPACE[b[1:]] | (b[1:] >= 0xE0)
    return np.concatenate([[0], np.flatnonzero(may_cut & low[:-1]) + 1, [len(b)]])


def _windows(chunks: np.ndarray, at: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first chunk, chunk after the last, digest) of the shortest runs of chunks with enough words.

    `words` counts the words before each cut `at`. There is a window from each chunk on and one
    up to each chunk, so that a repeated run is covered to both of its ends. Scripts that part
    no words count eight bytes as one.
    """
    n = len(chunks)
    edge = np.arange(n + 1)
    end = np.minimum(np.searchsorted(words, words + min_words), np.searchsorted(at, at + 8 * min_words))
    start = np.maximum(np.searchsorted(words, words - min_words, "right"), np.searchsorted(at, at - 8 * min_words, "right")) - 1
    pairs = np.concatenate([(edge * (n + 1) + end)[end <= n], (start * (n + 1) + edge)[start >= 0]])
    first, after = np.divmod(np.unique(pairs), n + 1)
    # A polynomial of the chunks' digests, read off its running sums.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(chunks * _powers(_BASE, n), dtype=np.uint64)])
    return first, after, (sums[after] - sums[first]) * _powers(_INVERSE, n + 1)[first]


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]), dtype=np.uint64)[:n]


def _text_windows(texts: pa.Array, min_words: int, words_per_chunk: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, end, digest) of every window of a column of texts."""
    rows, starts, ends, digests = [], [], [], []
    for i, text in enumerate(texts):
        text = text.as_py()
        if not text:
            continue
        at = chunk_starts(text, words_per_chunk)
        cuts = at.tolist()
        chunks = np.array([xxhash.xxh64_intdigest(text[a:b].strip()) for a, b in zip(cuts, cuts[1:])], np.uint64)
        space = _SPACE[np.frombuffer(text, np.uint8)]
        word_starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
        first, after, digest = _windows(chunks, at, np.searchsorted(word_starts, at), min_words)
        rows.append(np.full(len(first), i))
        starts.append(at[first])
        ends.append(at[after])
        digests.append(digest.view(np.int64))
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return join(rows), join(starts), join(ends), join(digests)


def repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS, words_per_chunk: int = WORDS_PER_CHUNK) -> DataFrame:
    """(doc_id, text_hash, spans): byte spans of passages that smaller doc_ids also hold."""
    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary")
    )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, _, _, digest = _text_windows(batch.column(1), min_words, words_per_chunk)
            yield pa.record_batch([pa.array(digest), batch.column(0).take(pa.array(row))], ["digest", "doc_id"])

    holders = rows.select("doc_id", "text").mapInArrow(digests, "digest long, doc_id long").groupBy("digest")
    repeated = holders.agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeated = written(repeated.select("digest", "first"), "repeated-windows")
    shared = docs.sparkSession.sparkContext.broadcast(key_bitmap(repeated.select("digest")))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, end, digest = _text_windows(batch.column(2), min_words, words_per_chunk)
            some = may_hold(shared.value, digest)
            row = pa.array(row[some])
            columns = [pa.array(digest[some]), batch.column(0).take(row), batch.column(1).take(row), pa.array(start[some]), pa.array(end[some])]
            yield pa.record_batch(columns, ["digest", "doc_id", "text_hash", "start", "end"])

    @F.pandas_udf("array<struct<start: long, end: long>>")
    def joined(windows: pd.Series) -> pd.Series:
        return pd.Series([_joined(w) for w in windows])

    found = rows.mapInArrow(candidates, "digest long, doc_id long, text_hash long, start long, end long")
    found = found.join(repeated, "digest").where("doc_id > first")
    windows = found.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("windows"))
    return windows.select("doc_id", "text_hash", joined("windows").alias("spans"))


def _joined(windows: list) -> list[dict[str, int]]:
    """Windows that overlap or adjoin as one span."""
    spans: list[list[int]] = []
    for start, end in sorted((w["start"], w["end"]) for w in windows):
        if spans and spans[-1][1] >= start:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return [{"start": a, "end": b} for a, b in spans]


def cut_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, words_per_chunk: int = WORDS_PER_CHUNK, name: str = "cut"
) -> DataFrame:
    """`docs` with a struct column `name`: text (what stays), n_removed, n_spans.

    A passage stays in the document with the smallest doc_id and goes from all others; repeats
    within one document stay. Every row is returned. Rows without a doc_id stay whole and
    count for nothing; rows that share a doc_id are one document and keep what they share. A
    NULL text stays NULL.
    """

    @F.pandas_udf("text string, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans):
            if text is None or found is None:
                out.append((None if text is None else text.decode("utf-8", "replace"), 0, 0))
                continue
            edges = [0, *(x for span in found for x in (span["start"], span["end"])), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((kept.decode("utf-8", "replace"), len(text) - len(kept), len(found)))
        return pd.DataFrame(out, columns=["text", "n_removed", "n_spans"])

    spans = written(repeated_spans(docs, min_words, words_per_chunk).toDF("_id", "_hash", "_spans"), "repeated-spans")
    # Only texts with something to cut move to the join.
    some, others = split_by_keys(docs, docs["doc_id"].cast("long"), spans.select("_id"))
    x = some.join(spans, (some["doc_id"] == spans["_id"]) & (F.xxhash64(some["text"]) == spans["_hash"]), "left")
    x = x.select(*[some[c] for c in docs.columns], cut(some["text"].cast("binary"), F.col("_spans")).alias(name))
    whole = F.struct(others["text"].alias("text"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    return x.unionByName(others.select(*docs.columns, whole.alias(name)))


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages of earlier documents are cut out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return cut_repeated_passages(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "cut.n_removed",
        "cut.n_spans",
        F.sha2(F.coalesce(F.col("cut.text"), F.lit("")).cast("binary"), 256).alias("kept_sha256"),
        F.col("cut.text").alias("text"),
    )
