"""Exact removal of repeated byte strings with a distributed sort of sampled suffixes.

All 50-byte strings are compared, at every byte of every text, but few suffixes are sorted. As
in suffix sorting by synchronizing sets, the sample follows the text itself:

1. Of the hashes of all 20-byte strings in a 50-byte string the least is its mark, and the place
   of the mark its anchor. Equal strings have equal marks, and anchors at the same distance from
   their start. Neighbouring strings mostly share their anchor, so there is one for about every
   16 bytes.
2. Marks that occur in one document only are left out: their strings have no equal in another.
3. The suffixes at the anchors are dealt to tasks by their mark and sorted there, and so are the
   bytes before them, read backwards. Each string consists of up to 30 bytes before its anchor
   and the beginning of the anchor's suffix. It equals another if both parts do, which the
   lengths of common beginnings in the two orders tell.
4. Among equal strings the smallest doc_id comes first and keeps its bytes.

Of documents with equal texts only the first is sorted; the others lose all their strings to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelake.llm.bitmaps import key_bitmap, may_hold, split_by_keys
from reelake.llm.common import read_table, written

LENGTH = 50
REACH = 31  # places of a 20-byte string in a 50-byte string
_BEFORE = REACH - 1
_BYTE_HASH = np.random.default_rng(3).integers(0, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PIECE = 1 << 20
_ROWS_AT_ONCE = 1 << 17


def _marks(b: np.ndarray) -> np.ndarray:
    """The mark of the 50-byte string at each start; `b` has 50 bytes at least.

    The lowest five bits are no part of the mark: they tell how far after the start it lies.
    """
    power, h, width, short = _BASE, _BYTE_HASH[b], 1, None
    while width < 16:
        h = h[:-width] * power + h[width:]
        power, width = power * power, width * 2
        short = h if width == 4 else short
    h = h[:-4] * (_BASE * _BASE * _BASE * _BASE) + short[16:]  # 20 bytes
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) & ~np.uint64(31)
    for reach in (1, 2, 4, 8, 15):
        h = np.minimum(h[:-reach], h[reach:] + np.uint64(reach))
    return h  # least of 31, the first of equal ones


def _anchors(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(marks, places, least, most) of a text's anchors, a piece of the text at a time.

    The strings of an anchor start from `most` to `least` bytes before it.
    """
    b = np.frombuffer(text, np.uint8)
    for at in range(0, len(b) - LENGTH + 1, _PIECE):
        marks = _marks(b[at : at + _PIECE + LENGTH - 1])
        places = np.arange(at, at + len(marks)) + (marks & np.uint64(31)).astype(np.int64)
        first = np.flatnonzero(np.diff(places, prepend=-1))
        last = np.append(first[1:], len(marks)) - 1
        yield (marks[first] >> np.uint64(5)).view(np.int64), places[first], places[first] - at - last, places[first] - at - first


def repeated_marks(rows: DataFrame) -> DataFrame:
    """The marks that occur in at least two rows of (doc_id, text_hash, text)."""

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(0):
                of_text = [marks for marks, *_ in _anchors(text.as_py())]
                found.append(np.unique(np.concatenate(of_text)))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(found))], ["mark"])

    counted = rows.select("text").mapInArrow(marks, "mark long").groupBy("mark").agg(F.count(F.lit(1)).alias("n"))
    return counted.where("n > 1").select("mark")


def sampled_suffixes(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """The anchors whose mark may be one of `marks`, each with the bytes around it.

    `around` holds the 30 bytes before the anchor and the 50 from it on, zeros beyond the text.
    """
    shared = rows.sparkSession.sparkContext.broadcast(key_bitmap(marks))
    names = ["doc_id", "text_hash", "mark", "at", "least", "most", "around"]

    def together(found: list[tuple]) -> pa.RecordBatch:
        *numbers, around = map(np.concatenate, zip(*found))
        ends = pa.py_buffer(np.arange(len(around) + 1, dtype=np.int32) * around.shape[1])
        strings = pa.Array.from_buffers(pa.binary(), len(around), [None, ends, pa.py_buffer(around)])
        return pa.record_batch([*map(pa.array, numbers), strings], names)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, waiting = [], 0
            for doc_id, text_hash, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(bytes(_BEFORE) + text + bytes(LENGTH), np.uint8), _BEFORE + LENGTH)
                for anchors in _anchors(text):
                    mark, at, least, most = (a[may_hold(shared.value, anchors[0])] for a in anchors)
                    found.append((np.full(len(at), doc_id), np.full(len(at), text_hash), mark, at, least, most, windows[at]))
                    waiting += len(at)
                    if waiting > _ROWS_AT_ONCE:
                        yield together(found)
                        found, waiting = [], 0
            if found:
                yield together(found)

    return rows.mapInArrow(sample, "doc_id long, text_hash long, mark long, at long, least long, most long, around binary")


def _sorted_strings(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of byte strings of one length, and how many leading bytes each shares with the one before."""
    order = np.argsort(np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel())
    differ = np.ones((len(strings), strings.shape[1] + 1), bool)
    differ[1:, :-1] = strings[order[1:]] != strings[order[:-1]]
    return order, differ.argmax(axis=1)


def _names(order: np.ndarray, shared: np.ndarray, length: int) -> np.ndarray:
    """Numbers for strings: equal for those that begin with the same `length` bytes."""
    names = np.empty(len(order), np.int64)
    names[order] = np.cumsum(shared < length)
    return names


def _compared(doc_ids: np.ndarray, least: np.ndarray, most: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor: its strings that an anchor of another document before it has, and whether it has a new one.

    Bit n of the first result stands for the string that starts n bytes before the anchor.
    """
    suffixes, before = _sorted_strings(around[:, _BEFORE:]), _sorted_strings(around[:, _BEFORE - 1 :: -1])
    repeats, has_new = np.zeros(len(doc_ids), np.int64), np.zeros(len(doc_ids), bool)
    for n in range(REACH):
        rows = np.flatnonzero((least <= n) & (n <= most))
        names = (_names(*suffixes, LENGTH - n) * (len(doc_ids) + 1) + _names(*before, n))[rows]
        order = np.argsort(names, kind="stable")
        rows, names = rows[order], names[order]
        new = np.diff(names, prepend=-1) != 0
        owners = doc_ids[rows[new]][np.cumsum(new) - 1]
        repeats[rows] |= (doc_ids[rows] != owners).astype(np.int64) << n
        has_new[rows[new]] = True
    return repeats, has_new


def copied_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash) of the documents whose whole text, of 50 bytes or more, a smaller doc_id also has."""
    long_enough = docs.where(f"doc_id IS NOT NULL AND octet_length(text) >= {LENGTH}")
    rows = long_enough.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.md5(F.col("text").cast("binary")).alias("digest"))
    rows = written(rows, "text-digests")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return rows.join(first, "digest").where("doc_id > first").select("doc_id", "text_hash").distinct()


def repeated_strings(docs: DataFrame, copied: DataFrame) -> DataFrame:
    """(doc_id, text_hash, found): the 50-byte strings that a smaller doc_id also holds.

    `found` is the place of an anchor, followed by 31 bits; bit n is set if the string that starts
    n bytes before the anchor is such a one.

    `copied` has the documents to leave out, those of `copied_documents`.
    """
    rows = docs.where(f"doc_id IS NOT NULL AND octet_length(text) >= {LENGTH}").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary")
    )
    perhaps, others = split_by_keys(rows, F.col("doc_id"), copied.select("doc_id"))
    rows = others.unionByName(perhaps.join(copied, ["doc_id", "text_hash"], "left_anti").select(*others.columns))
    marks = written(repeated_marks(rows), "repeated-marks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0

        def compared() -> pa.RecordBatch:
            """Compares what is held and keeps the anchors that rows still to come may repeat."""
            doc_ids, text_hashes, marks, at, least, most, around = columns = [np.concatenate(c) for c in zip(*held)]
            repeats, has_new = _compared(doc_ids, least, most, around)
            open_ones = has_new & (marks == marks[-1])
            held[:] = [tuple(c[open_ones] for c in columns)]
            out = repeats > 0
            return pa.record_batch([pa.array(c[out]) for c in (doc_ids, text_hashes, at << REACH | repeats)], ["doc_id", "text_hash", "found"])

        for batch in batches:
            if batch.num_rows:
                around = np.frombuffer(b"".join(batch.column(6).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                held.append((*(batch.column(i).to_numpy() for i in range(6)), around))
                waiting += batch.num_rows
            if waiting > _ROWS_AT_ONCE:
                yield compared()
                waiting = 0
        if waiting:
            yield compared()

    laid_out = sampled_suffixes(rows, marks).repartition("mark").sortWithinPartitions("mark", "doc_id")
    return laid_out.mapInArrow(compare, "doc_id long, text_hash long, found long")


def cut_repeated_strings(docs: DataFrame, name: str = "cut") -> DataFrame:
    """`docs` with a struct column `name`: kept (the bytes that stay), n_removed, n_spans.

    Each byte goes that lies in a 50-byte string which also starts in a document with a smaller
    doc_id. Every row is returned; NULL texts count as empty. Rows without a doc_id stay whole
    and count for nothing, and rows that share a doc_id are one document.
    """

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, starts: pd.Series, whole: pd.Series) -> pd.DataFrame:
        out = []
        for text, found, is_copy in zip(texts, starts, whole):
            if is_copy:
                out.append((b"", len(text), 1))
                continue
            if text is None or found is None:
                out.append((text or b"", 0, 0))
                continue
            anchor, back = np.nonzero(np.asarray(found)[:, None] >> np.arange(REACH) & 1)
            at = (np.asarray(found) >> REACH)[anchor] - back
            edge = np.zeros(len(text) + 1, np.int64)
            np.add.at(edge, at, 1)
            np.add.at(edge, at + LENGTH, -1)
            gone = np.cumsum(edge[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            out.append((kept, int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
        return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    copied = written(copied_documents(docs), "copied-documents")
    starts = repeated_strings(docs, copied).groupBy("doc_id", "text_hash").agg(F.collect_list("found").alias("starts"))
    gone = starts.withColumn("whole", F.lit(False)).unionByName(copied.withColumn("whole", F.lit(True)), allowMissingColumns=True)
    gone = gone.toDF("_id", "_hash", "_starts", "_whole")
    x = docs.join(gone, (docs["doc_id"] == gone["_id"]) & (F.xxhash64(docs["text"]) == gone["_hash"]), "left")
    is_copy = F.coalesce(gone["_whole"], F.lit(False))
    return x.select(*[docs[c] for c in docs.columns], cut(docs["text"].cast("binary"), gone["_starts"], is_copy).alias(name))


def document_suffix_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 50-byte strings of earlier ones, and what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return cut_repeated_strings(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "cut.n_removed",
        "cut.n_spans",
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )
