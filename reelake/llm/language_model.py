"""Scoring texts with a language model whose counts live in a log-frequency Bloom filter.

The model is a bigram model. Counts of all word pairs of the corpus are quantised to levels that
grow by half each, and a pair of level q is entered in the filter q times, once for each level up
to its own. Asking for level after level until one is missing gives a pair's count back. The
filter takes some 12 bits for an entry and no words; one unseen pair in a hundred looks seen.

The filter's size follows the corpus. It consists of segments of bounded size, and goes to the
workers in pieces of bounded size, one after another, each for the pairs that it covers.

A seen pair's probability is count(v w) / (count(v) + k(v)), an unseen one's is k(v) /
(count(v) + k(v)) times the smoothed share of w alone, where k(v) = count(v)**0.9 stands for how
many different words follow v. Apart from pair counts all terms belong to single words, so they
are added up for each word of a document, with the exact word counts joined in.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelake.llm.common import most_frequent, read_table, written

FREQUENT_WORDS = 200_000
ENTRY_BITS = 12
PROBES = 5
SEGMENT_TEXT = 1 << 25  # bytes of text whose pairs share a segment of the filter
PIECE_BYTES = 1 << 27  # of the filter, in the workers' memory at a time
FOLLOWERS = 0.9

_LEVELS = np.unique(np.floor(1.5 ** np.arange(100))).astype(np.int64)  # least count of each level
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_START = np.uint64(1)
_FLUSH_AT = 1 << 20
_TEXTS = 500  # texts scored at once


def _hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _tokens(text: bytes | None) -> np.ndarray:
    """The hashes of a text's words and of its end, a token that no word can equal."""
    words = (text or b"").translate(_LOWER).split()
    words.append(b"\n")
    return np.fromiter(map(_hash, words), np.uint64, len(words))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """The hash of each token together with the one before it."""
    return _mix(np.concatenate([[_START], tokens[:-1]]) * _ODD + tokens)


def _entry(pairs: np.ndarray, level: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The place of each pair's entry of a level in a segment of 64-bit words, and its bits there."""
    h = _mix(pairs + np.uint64(level * int(_ODD) % 2**64))
    bits = np.zeros(len(h), np.uint64)
    for i in range(PROBES):
        bits |= np.uint64(1) << ((h >> np.uint64(6 * i)) & np.uint64(63))
    return ((h >> np.uint64(32)) * np.uint64(words)) >> np.uint64(32), bits


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each token occurs in the column `text`; `word` is a 64-bit hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            hashes = np.fromiter(map(_hash, words), np.uint64, len(words)).view(np.int64)
            return pa.record_batch([pa.array(hashes), pa.array(words.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            words[b"\n"] += batch.num_rows
            for text in batch.column(0):
                words.update((text.as_py() or b"").translate(_LOWER).split())
                if len(words) > _FLUSH_AT:
                    yield rows()
                    words.clear()
        yield rows()

    rows = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word long, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


def pair_filter(docs: DataFrame, segments: int, entry_bits: int = ENTRY_BITS) -> DataFrame:
    """(segment, bits): the log-frequency Bloom filter of the word pairs of the column `text`.

    Tasks send the distinct pairs of about a million tokens at once as packed arrays, so pairs
    that are frequent everywhere take no more room than others.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def rows() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            segment = pairs % np.uint64(segments)
            order = np.argsort(segment, kind="stable")
            pairs, n, segment = pairs[order], n[order].astype(np.uint32), segment[order]
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(segment)) + 1, [len(segment)]])
            spans = list(zip(cuts[:-1], cuts[1:]))
            columns = [
                pa.array([int(segment[a]) for a, _ in spans], pa.int32()),
                pa.array([pairs[a:b].tobytes() for a, b in spans], pa.binary()),
                pa.array([n[a:b].tobytes() for a, b in spans], pa.binary()),
            ]
            return pa.record_batch(columns, ["segment", "pairs", "n"])

        size = 0
        for batch in batches:
            for text in batch.column(0):
                held.append(_pairs(_tokens(text.as_py())))
                size += len(held[-1])
                if size > _FLUSH_AT:
                    yield rows()
                    held, size = [], 0
        if held:
            yield rows()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, pairs, n = None, [], []

        def row() -> pa.RecordBatch:
            distinct, place = np.unique(np.concatenate(pairs), return_inverse=True)
            counts = np.bincount(place, weights=np.concatenate(n))
            levels = np.searchsorted(_LEVELS, counts, side="right")
            bits = np.zeros(max(1, int(levels.sum()) * entry_bits // 64), np.uint64)
            for level in range(1, int(levels.max()) + 1):
                np.bitwise_or.at(bits, *_entry(distinct[levels >= level], level, len(bits)))
            return pa.record_batch([pa.array([segment], pa.int32()), pa.array([bits.tobytes()], pa.binary())], ["segment", "bits"])

        for batch in batches:
            for at, p, c in zip(*batch.columns):
                if at.as_py() != segment:
                    if pairs:
                        yield row()
                    segment, pairs, n = at.as_py(), [], []
                pairs.append(np.frombuffer(p.as_py(), np.uint64))
                n.append(np.frombuffer(c.as_py(), np.uint32))
        if pairs:
            yield row()

    rows = docs.select(F.col("text").cast("binary")).mapInArrow(gather, "segment int, pairs binary, n binary")
    return rows.repartitionById(segments, F.col("segment")).sortWithinPartitions("segment").mapInArrow(build, "segment int, bits binary")


@dataclass
class LanguageModel:
    """A model learned by `learn`; its tables lie on shared storage."""

    words: DataFrame  # (word, n)
    segments: int
    filter: DataFrame  # (segment, bits)
    n_documents: int
    n_tokens: int
    n_words: int

    def share(self, n):
        """The smoothed share of a token that occurs `n` times."""
        return (n + 1) / (self.n_tokens + self.n_words + 1)


def learn(docs: DataFrame, segment_text: int = SEGMENT_TEXT, entry_bits: int = ENTRY_BITS) -> LanguageModel:
    """The model of the column `text`. NULL texts count as empty."""
    n_documents, size = docs.select(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    words = written(word_counts(docs), "word-counts")
    n_words, n_tokens = words.select(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    segments = 1 + size // segment_text
    return LanguageModel(words, segments, written(pair_filter(docs, segments, entry_bits), "pair-filter"), n_documents, n_tokens, n_words)


def pair_counts(pairs: np.ndarray, segments: int, piece: dict[int, np.ndarray]) -> np.ndarray:
    """The quantised count of each pair whose segment is in `piece`, 0 if unseen, -1 elsewhere."""
    counts, home = np.full(len(pairs), -1, np.int64), pairs % np.uint64(segments)
    for segment, bits in piece.items():
        rows = np.flatnonzero(home == segment)
        counts[rows] = 0
        for level, least in enumerate(_LEVELS, 1):
            place, wanted = _entry(pairs[rows], level, len(bits))
            rows = rows[bits[place] & wanted == wanted]
            if not len(rows):
                break
            counts[rows] = least
    return counts


def _word_terms(model: LanguageModel, n, log10, where):
    """(context, unseen, alone): what a word seen `n` times adds to a score.

    Of these, `context` counts whenever a token follows it, `unseen` if that pair is unseen, and
    `alone` if the word itself ends an unseen pair.
    """
    followers = where(n > 0, n**FOLLOWERS, 1.0)
    return -log10(n + followers), log10(followers), log10(model.share(n))


def _uses(counts: np.ndarray, ends: np.ndarray, first: bool) -> list[np.ndarray]:
    """How each token counts, given the pair counts and where each text ends.

    In turn: as a token, as the start of a pair that was looked up, of an unseen pair, and as
    the second token of an unseen pair.
    """
    after = np.append(counts[1:], -1)
    after[ends - 1] = -1
    return [x.astype(np.int64) for x in (np.full(len(counts), first), after >= 0, after == 0, counts == 0)]


def score_documents(docs: DataFrame, model: LanguageModel, frequent_words: int = FREQUENT_WORDS, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for documents (doc_id, text).

    Both scores are base-10 logarithms of the text's probability: `base_score` by single words,
    `score` by the model. Texts end with a token of their own; NULL texts are empty. Rows that
    share a doc_id, NULL included, are parts of one document: their numbers are added.
    """
    spark = docs.sparkSession
    top = most_frequent(model.words, frequent_words).select("word", "n").toArrow()
    words, times = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy().astype(float)
    order = np.argsort(words)
    terms = np.array(_word_terms(model, times[order], np.log10, np.where))
    frequent = spark.sparkContext.broadcast((words[order], terms))
    start = [float(t) for t in _word_terms(model, float(model.n_documents), np.log10, np.where)]
    n_segments = model.segments
    schema = (
        "doc_id long, word long, times long, before long, before_new long, new long, "
        "n_tokens long, n_known long, base_score double, score double"
    )
    names = [c.split()[0] for c in schema.split(", ")]

    def scorer(piece, first: bool):
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, known_terms = frequent.value
            for batch in batches:
                for at in range(0, batch.num_rows, _TEXTS):
                    rows = batch.slice(at, _TEXTS)
                    texts = [_tokens(t.as_py()) for t in rows.column(1)]
                    sizes = np.array([len(t) for t in texts])
                    tokens, doc = np.concatenate(texts), np.repeat(np.arange(len(texts)), sizes)
                    counts = pair_counts(np.concatenate([_pairs(t) for t in texts]), n_segments, piece.value)
                    uses = _uses(counts, np.cumsum(sizes), first)
                    place = np.minimum(np.searchsorted(known, tokens), max(0, len(known) - 1))
                    hit = known[place] == tokens if len(known) else np.zeros(len(tokens), bool)

                    # What needs no word table: seen pairs, the start, and frequent words.
                    add = lambda values, at: np.bincount(doc[at], weights=values, minlength=len(texts)).astype(float)
                    total = add(np.log10(counts[counts > 0]), counts > 0)
                    begins = counts[np.cumsum(sizes) - sizes]
                    total += (begins >= 0) * start[0] + (begins == 0) * start[1]
                    base = add(known_terms[2][place[hit]] * first, hit)
                    for use, terms in zip(uses[1:], known_terms):
                        total += add(terms[place[hit]] * use[hit], hit)
                    ids = rows.column(0)
                    nothing = pa.array(np.zeros(len(texts), np.int64))
                    own = _mix(ids.fill_null(0).to_numpy().view(np.uint64) * _ODD).view(np.int64)
                    sums = [sizes * first, add(np.ones(hit.sum()), hit).astype(np.int64) * first, base, total]
                    yield pa.record_batch([ids, pa.array(own), *[nothing] * 4, *map(pa.array, sums)], names)

                    # All others are counted for each document, to meet the word table.
                    rare = np.flatnonzero(~hit)
                    if len(rare):
                        rare = rare[np.lexsort((tokens[rare], doc[rare]))]
                        edge = np.flatnonzero(np.append(True, (np.diff(doc[rare]) != 0) | (np.diff(tokens[rare]) != 0)))
                        columns = [ids.take(pa.array(doc[rare[edge]])), pa.array(tokens[rare[edge]].view(np.int64))]
                        columns += [pa.array(np.add.reduceat(use[rare], edge)) for use in uses]
                        zeros = [pa.array(np.zeros(len(edge), kind)) for kind in (np.int64, np.int64, float, float)]
                        yield pa.record_batch([*columns, *zeros], names)

        return score

    # The filter in pieces: each is as many segments as the limit allows, one at least.
    sizes = {r[0]: r[1] for r in model.filter.select("segment", F.octet_length("bits")).collect()}
    pieces, used = [[]], 0
    for segment in range(n_segments):
        if used + sizes.get(segment, 0) > piece_bytes and pieces[-1]:
            pieces.append([])
            used = 0
        pieces[-1].append(segment)
        used += sizes.get(segment, 0)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    parts = None
    for i, segments in enumerate(pieces):
        held = dict.fromkeys(segments, np.zeros(1, np.uint64))
        for segment, bits in zip(*model.filter.where(F.col("segment").between(segments[0], segments[-1])).toArrow().columns):
            held[segment.as_py()] = np.frombuffer(bits.as_py(), np.uint64)
        scored = texts.mapInArrow(scorer(spark.sparkContext.broadcast(held), i == 0), schema)
        parts = parts.unionByName(scored) if parts else scored

    x = parts.join(model.words, "word", "left")
    n = F.coalesce("n", F.lit(0)).cast("double")
    context, unseen, alone = _word_terms(model, n, F.log10, lambda c, a, b: F.when(c, a).otherwise(b))
    return x.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(n > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base_score") + F.col("times") * alone).alias("base_score"),
        F.sum(F.col("score") + F.col("before") * context + F.col("before_new") * unseen + F.col("new") * alone).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score by a model that leaves out one document in seven to test it on."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = learn(docs.where(~held_out))
    scores = score_documents(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
