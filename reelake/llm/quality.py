"""Quality rules kept as a ledger: measure once, store failure bits, decide by policy.

Each document is measured once. Every rule then turns the measurements into one bit of
`failures`, whether or not a policy uses the rule. A policy is a versioned set of rules: a
document is kept when none of the policy's bits is set. Changing a policy, or asking what each
rule costs, reads only the stored bits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelake.llm.common import free_name, read_table

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_doubled_words")
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BLANK = re.compile(rb"[\x09-\x0D\x20]")
_PIECE = 1 << 20

# Rule name -> what fails it, given the struct of measurements. A rule's bit is its place in
# this table, so new rules are added at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 10,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: (m["n_lines"] >= 4) & (2 * m["n_dup_lines"] > m["n_lines"]),
    "doubled_words": lambda m: 5 * m["n_doubled_words"] > m["n_words"],
    "long_words": lambda m: m["word_chars"] > 25 * m["n_words"],
}
BASE_RULES = ("few_words", "repeated_windows")
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE_RULES,
    "v1": (*BASE_RULES, "symbols", "repeated_lines"),
    "v2": (*BASE_RULES, "symbols", "repeated_lines", "doubled_words"),
}
DEFAULT_POLICY = "v2"


def _repeated_words(words: np.ndarray) -> int:
    """Words, given as hashes, that lie in a 5-word window found at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    windows = words[:n]
    for i in range(1, WINDOW):
        windows = windows * _ODD + words[i : i + n]
        windows ^= windows >> np.uint64(29)
    in_order = np.sort(windows)
    repeated = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(repeated):
        return 0
    starts = np.flatnonzero(np.isin(windows, repeated))
    covered = np.zeros(len(words), bool)
    for i in range(WINDOW):
        covered[starts + i] = True
    return int(covered.sum())


def _pieces(text: bytes) -> Iterator[bytes]:
    """A text in pieces of about a megabyte that cut no word."""
    at = 0
    while at < len(text):
        end = _BLANK.search(text, at + _PIECE)
        end = end.start() if end else len(text)
        yield text[at:end]
        at = end


def _measure(text: bytes | None) -> tuple[int, ...]:
    text, hashes, word_chars = text or b"", [np.zeros(0, np.uint64)], 0
    for piece in _pieces(text):
        words = piece.split()
        joined = np.frombuffer(b"".join(words), np.uint8)
        word_chars += int(np.count_nonzero((joined & 0xC0) != 0x80))
        hashes.append(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64))
    words = np.concatenate(hashes)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        word_chars,
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        int(np.count_nonzero(words[1:] == words[:-1])),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measure_text(texts: pd.Series) -> pd.DataFrame:
    """The measurements of each text, given as UTF-8 bytes."""
    return pd.DataFrame([_measure(t) for t in texts], columns=list(MEASURES), dtype="int64")


def rule_bits(rules: Iterable[str]) -> int:
    """The bit mask of the named rules."""
    places = list(RULES)
    return sum(1 << places.index(r) for r in set(rules))


def passes(failures: Column, rules: Iterable[str]) -> Column:
    """True where none of the named rules failed."""
    return failures.bitwiseAND(F.lit(rule_bits(rules)).cast("long")) == 0


def rule_ledger(docs: DataFrame, text: str = "text", name: str = "ledger") -> DataFrame:
    """`docs` with a struct column `name`: every measurement and the failure bits.

    All columns and rows stay, repeated rows included. A NULL text measures like an empty
    one: no words, so `few_words` fails.
    """
    measured = docs.withColumn(name, measure_text(F.col(text).cast("binary")))
    failures = F.lit(0).cast("long")
    for bit, fails in enumerate(RULES.values()):
        failures = failures + F.when(fails(F.col(name)), F.lit(1 << bit)).otherwise(F.lit(0))
    return measured.withColumn(name, F.col(name).withField("failures", failures))


def rule_ablation(ledger: DataFrame, policy: str = DEFAULT_POLICY, name: str = "ledger") -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that it alone rejects.

    The ledger is first counted by its bits, at most one row for each combination of rules.
    """
    rules = POLICIES[policy]
    counted = ledger.groupBy(F.col(name)["failures"].alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rows = [F.struct(F.lit(r).alias("rule"), F.lit(rule_bits([r])).cast("long").alias("bit")) for r in rules]
    by_rule = counted.select("bits", "n", F.inline(F.array(*rows)))
    in_policy = F.col("bits").bitwiseAND(F.lit(rule_bits(rules)).cast("long"))
    count_if = lambda c: F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0))
    return by_rule.groupBy("rule").agg(
        count_if(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("n_failed"),
        count_if(in_policy == F.col("bit")).alias("n_only_this_rule"),
    )


def keep_good_documents(docs: DataFrame, policy: str = DEFAULT_POLICY) -> DataFrame:
    """The rows of `docs` that pass a policy, with their columns unchanged."""
    name = free_name(docs, "_ledger")
    ledger = rule_ledger(docs, name=name)
    return ledger.where(passes(F.col(name)["failures"], POLICIES[policy])).select(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    m = rule_ledger(docs).select("doc_id", "ledger.*")
    return m.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes(F.col("failures"), BASE_RULES)).alias("base_failed"),
        passes(F.col("failures"), {*BASE_RULES, *POLICIES[DEFAULT_POLICY]}).alias("kept"),
        "failures",
    )
