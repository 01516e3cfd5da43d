"""Finding benchmark passages in documents with a positional inverted index.

Benchmark items become phrases: every run of ten words, or the whole item where it is
shorter. The documents' words are counted, and for each phrase its rarest words are chosen.
The index stores where documents hold these words. Lists of positions, each moved by its
word's place in the phrase, are intersected from the rarest word on; what remains starts a
match. Each is then compared with the document's words: an exact match has all words in place,
a near match has all of them within a few words of their place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelake.llm.bitmaps import key_bitmap, may_hold, rows_matching
from reelake.llm.common import read_table, written

PHRASE_WORDS = 10
RAREST = 3
# A word is a run of ASCII letters and digits and of characters beyond ASCII.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def text_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORDS).split()


def _hash(word: bytes) -> int:
    """A word's 64-bit hash as Spark stores it, signed."""
    h = xxhash.xxh64_intdigest(word)
    return h - (1 << 64) if h >> 63 else h


def benchmark_phrases(items: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """(item_id, phrase, words) for items (item_id, text); `phrase` is a hash of the words."""

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = text_words(text.as_py())
                runs = {tuple(words[i : i + phrase_words]) for i in range(max(1, len(words) - phrase_words + 1))}
                out += [(item, _hash(b" ".join(run)), list(run)) for run in sorted(runs) if run]
            columns = [[r[i] for r in out] for i in range(3)]
            types = (pa.string(), pa.int64(), pa.list_(pa.binary()))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["item_id", "phrase", "words"])

    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    return rows.mapInArrow(phrases, "item_id string, phrase long, words array<binary>")


def _word_test(bitmap: np.ndarray):
    """A test whether a word may be in the bitmap, which remembers its answers for a while."""
    known: dict[bytes, bool] = {}

    def test(words: list[bytes]) -> list[bool]:
        new = [w for w in set(words) if w not in known]
        if len(known) > 500_000:
            known.clear()
            new = list(set(words))
        if new:
            known.update(zip(new, may_hold(bitmap, np.array([_hash(w) for w in new], np.int64)).tolist()))
        return [known[w] for w in words]

    return test


def word_frequencies(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, n): how often the documents hold each word of `terms`, and perhaps some others."""
    shared = docs.sparkSession.sparkContext.broadcast(key_bitmap(terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = _word_test(shared.value)
        for batch in batches:
            counted: Counter[bytes] = Counter()
            for text in batch.column(0):
                counted.update(text_words(text.as_py()))
            words = list(counted)
            kept = [w for w, known in zip(words, test(words)) if known]
            yield pa.record_batch([pa.array([_hash(w) for w in kept], pa.int64()), pa.array([counted[w] for w in kept], pa.int64())], ["term", "n"])

    return docs.select(F.col("text").cast("binary")).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_words, term, positions): the postings of the given words.

    Each document also has one row with a NULL term, which holds its number of words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(key_bitmap(terms))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = _word_test(shared.value)
        for batch in batches:
            row, sizes, term, positions = [], [], [], []
            for i, text in enumerate(batch.column(2)):
                words = text_words(text.as_py())
                places: dict[bytes, list[int]] = {}
                for at, (word, known) in enumerate(zip(words, test(words))):
                    if known:
                        places.setdefault(word, []).append(at)
                row += [i] * (1 + len(places))
                sizes += [len(words)] * (1 + len(places))
                term += [None, *map(_hash, places)]
                positions += [None, *places.values()]
            at = pa.array(row, pa.int64())
            columns = [batch.column(0).take(at), batch.column(1).take(at), pa.array(sizes, pa.int64()), pa.array(term, pa.int64()), pa.array(positions, pa.list_(pa.int32()))]
            yield pa.record_batch(columns, ["doc_id", "text_hash", "n_words", "term", "positions"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary"))
    return rows.mapInArrow(post, "doc_id long, text_hash long, n_words long, term long, positions array<int>")


def _rarest_terms(phrases: DataFrame, frequencies: DataFrame) -> DataFrame:
    """(phrase, n_words, words, terms): each phrase's rarest places, rarest first.

    A phrase with a word that no document holds is left out. One of fewer words repeats its
    last place, which changes no intersection.
    """
    places = phrases.select("phrase", F.size("words").alias("n_words"), F.posexplode("terms").alias("offset", "term"))
    rated = places.join(frequencies, "term", "left")
    order = F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term")))
    chosen = rated.groupBy("phrase", "n_words").agg(order.alias("places")).where(F.col("places")[0]["n"] > 0)
    pick = [F.col("places")[F.least(F.lit(i), F.size("places") - 1)] for i in range(RAREST)]
    return chosen.select("phrase", "n_words", *[p[f].alias(f"{f}_{i}") for i, p in enumerate(pick) for f in ("term", "offset")])


def phrase_matches(docs: DataFrame, phrases: DataFrame, slop: int = 0) -> tuple[DataFrame, DataFrame]:
    """Where documents (doc_id, text) hold phrases (phrase, words).

    Gives two tables: (doc_id, text_hash, n_words) with a row for each document, and
    (doc_id, text_hash, n_hit, phrases, near_phrases) for those with a match: how many of
    their words lie in an exact match, the phrases matched exactly, and those of which every
    word lies within `slop` words of its place.
    """
    @F.pandas_udf("array<long>")
    def term_hashes(words: pd.Series) -> pd.Series:
        return pd.Series([[_hash(w) for w in ws] for ws in words])

    phrases = written(phrases.dropDuplicates(["phrase"]).withColumn("terms", term_hashes("words")), "phrases")
    terms = phrases.select(F.explode("terms").alias("term")).distinct()
    chosen = written(_rarest_terms(phrases, word_frequencies(docs, terms)), "rarest-terms")
    wanted = chosen.select(F.explode(F.array(*[f"term_{i}" for i in range(RAREST)])).alias("term")).distinct()
    index = written(positional_index(docs, wanted), "positional-index")

    postings = index.where("term IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "text_hash", "term", "positions")
    starts = postings.join(chosen, F.col("term") == F.col("term_0")).select(
        "doc_id", "text_hash", *chosen.columns, F.explode(F.transform("positions", lambda p: p - F.col("offset_0"))).alias("start")
    ).distinct()
    for i in range(1, RAREST):
        other = postings.toDF("_id", "_hash", "_term", "_positions")
        same = (F.col("doc_id") == F.col("_id")) & (F.col("text_hash") == F.col("_hash")) & (F.col(f"term_{i}") == F.col("_term"))
        place = F.col("start") + F.col(f"offset_{i}")
        close = F.exists("_positions", lambda p: F.abs(p - place) <= slop) if slop else F.array_contains("_positions", place)
        starts = starts.join(other, same).where(close).drop("_id", "_hash", "_term", "_positions")
    found = starts.select("doc_id", "text_hash", "phrase", "n_words", "start")
    if slop:
        found = found.join(phrases.select("phrase", "words"), "phrase")
    else:
        found = found.withColumn("words", F.lit(None).cast("array<binary>"))
    grouped = found.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "n_words", "phrase", "words")).alias("starts"))
    grouped = written(grouped, "phrase-starts")

    @F.pandas_udf("n_hit long, phrases array<long>, near_phrases array<long>")
    def compare(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_compare(text_words(t), s, slop) for t, s in zip(texts, starts)], columns=["n_hit", "phrases", "near_phrases"])

    texts = rows_matching(docs.select(F.col("doc_id").cast("long").alias("_id"), "text"), F.col("_id"), grouped.select("doc_id"))
    x = grouped.join(texts, (F.col("doc_id") == F.col("_id")) & (F.col("text_hash") == F.xxhash64("text")))
    x = x.select("doc_id", "text_hash", compare(F.col("text").cast("binary"), "starts").alias("m")).select("doc_id", "text_hash", "m.*")
    x = x.dropDuplicates(["doc_id", "text_hash"])
    return index.where("term IS NULL").select("doc_id", "text_hash", "n_words"), x


def _compare(words: list[bytes], starts: list, slop: int) -> tuple[int, list[int], list[int]]:
    hit, exact, near = np.zeros(len(words), bool), set(), set()
    for s in starts:
        at, n = s["start"], s["n_words"]
        if at >= 0 and _hash(b" ".join(words[at : at + n])) == s["phrase"]:
            hit[at : at + n] = True
            exact.add(s["phrase"])
        elif slop and all(w in words[max(0, at + i - slop) : max(0, at + i + slop + 1)] for i, w in enumerate(s["words"])):
            near.add(s["phrase"])
    return int(hit.sum()), sorted(exact), sorted(near - exact)


def find_benchmark_items(docs: DataFrame, items: DataFrame, phrase_words: int = PHRASE_WORDS, slop: int = 0) -> DataFrame:
    """(doc_id, text_hash, n_words, n_hit, items, near_items) for each row of documents (doc_id, text).

    `items` and `near_items` are the sorted ids of the items with an exact or only a near
    match. Every row is returned; NULL texts have no words, and rows without a doc_id are not
    searched. Items without words match nothing, and items that repeat an id are one item.
    """
    phrases = written(benchmark_phrases(items, phrase_words), "benchmark-phrases")
    lengths, matches = phrase_matches(docs, phrases, slop)
    matches = written(matches, "phrase-matches")
    ids = phrases.select("item_id", F.col("phrase").alias("_phrase")).where("item_id IS NOT NULL").distinct()
    found = matches.select("doc_id", "text_hash", F.explode("phrases").alias("_phrase"), F.lit(True).alias("exact"))
    if slop:
        found = found.unionByName(matches.select("doc_id", "text_hash", F.explode("near_phrases").alias("_phrase"), F.lit(False).alias("exact")))
    exact = lambda is_exact: F.sort_array(F.collect_set(F.when(F.col("exact") == is_exact, F.col("item_id"))))
    named = found.join(ids, "_phrase").groupBy("doc_id", "text_hash").agg(exact(True).alias("items"), exact(False).alias("near_items"))
    hits = matches.select("doc_id", "text_hash", "n_hit").join(named, ["doc_id", "text_hash"], "left")
    none = F.array().cast("array<string>")
    items_or_none = F.coalesce("items", none)
    return lengths.join(hits, ["doc_id", "text_hash"], "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        items_or_none.alias("items"),
        F.array_except(F.coalesce("near_items", none), items_or_none).alias("near_items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """The rows of `docs` that hold no benchmark phrase, columns unchanged."""
    found = find_benchmark_items(docs, items, phrase_words).where("n_hit > 0").select(F.col("doc_id").alias("_hit_id"))
    return docs.join(found, docs["doc_id"] == found["_hit_id"], "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items every document holds, and how many of its words they cover."""
    found = find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
