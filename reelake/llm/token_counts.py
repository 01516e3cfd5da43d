"""Token counts that run the tokenizer once for each distinct word.

The tokenizer drops white space and never merges across it, so a text has as many tokens as
its words have together. Distinct words are counted over the corpus and tokenized once each.
The most frequent ones, a table of fixed size, go to every task, which adds up most of a
document at once; its other words are joined with the word table. Token ids are never kept.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelake.llm.common import most_frequent, read_table, written

FREQUENT_WORDS = 200_000
MAX_TOKENS = 2048
_FLUSH_AT = 300_000


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_str(definition)


def distinct_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, summed within each task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(words.keys(), pa.binary()), pa.array(words.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                words.update((text.as_py() or b"").split())
                if len(words) > _FLUSH_AT:
                    yield rows()
                    words.clear()
        yield rows()

    texts = docs.select(F.col("text").cast("binary"))
    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_tokens(docs: DataFrame, tokenizer_json: str, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for documents (doc_id, text).

    `tokenizer_json` is the definition of a tokenizer that drops white space. A NULL text
    counts as empty. Rows that share a doc_id, NULL included, are parts of one document: their
    counts are added. At most `frequent_words` words pass through Spark's driver.
    """

    @F.pandas_udf("long")
    def pieces(words: pd.Series) -> pd.Series:
        texts = [w.decode("utf-8", "replace") for w in words]
        found = _tokenizer(tokenizer_json).encode_batch_fast(texts, add_special_tokens=False)
        return pd.Series([len(e) for e in found], dtype="int64")

    words = written(distinct_words(docs).withColumn("pieces", pieces("word")), "word-pieces")
    top = most_frequent(words, frequent_words).select("word", "pieces").toArrow()
    known = dict(zip(top.column(0).to_pylist(), top.column(1).to_pylist()))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, sums, rare, times = [], [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or b""
                counted = Counter(text.split())
                other = [w for w in counted if w not in known]
                total = sum(known[w] * n for w, n in counted.items() if w in known)
                # The first row of a document carries its sums. A document without rare words
                # sends a word with a blank, which no word table holds.
                other = other or [b" %d" % len(ids)]
                ids += [doc_id] * len(other)
                sizes += [len(text)] + [0] * (len(other) - 1)
                sums += [total] + [0] * (len(other) - 1)
                rare += other
                times += [counted[w] for w in other]
            columns = [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(rare, pa.binary()), pa.array(times, pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "n_known", "word", "times"])

    parts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        add_up, "doc_id long, n_bytes long, n_known long, word binary, times long"
    )
    tokens = F.col("n_known") + F.coalesce(F.col("times") * F.col("pieces"), F.lit(0))
    return (
        parts.join(words.select("word", "pieces"), "word", "left")
        .groupBy("doc_id")
        .agg(F.sum("n_bytes").alias("n_bytes"), F.sum(tokens).alias("n_tokens"))
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a training context.

    `tokenizer_dir` holds `word_bpe_49k.json`; it defaults to the TOKENIZER_DIR variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        counts = count_tokens(read_table(spark, folder, "documents"), f.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
