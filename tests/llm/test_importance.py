import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from reelake.llm import importance as I
from reelake.llm.common import read_table
from tests.llm.builders import documents, no_documents, odd_documents


def features(text, longest_run):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs], len(words)


def by_brute_force(docs, target, longest_run=1):
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(features(text, longest_run)[0])
    for text in target:
        t.update(features(text, longest_run)[0])
    n_s, n_t = sum(s.values()), sum(t.values())
    rows, order = {}, []
    for doc_id, text in docs:
        found, n_words = features(text, longest_run)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (n_s + 10_000) / ((s[b] + 1) * (n_t + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(found), weight, score, None]
        if n_words >= 20:
            order.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(order)[: len(order) // 10], 1):
        rows[doc_id][3] = rank
    return rows


def as_rows(found):
    rows = {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in found.collect()}
    return rows


def test_corpus_equals_brute_force(spark, sf_small):
    docs = [(r.doc_id, r.text) for r in read_table(spark, sf_small, "documents").collect()]
    target = [r.text for r in read_table(spark, sf_small, "benchmark").collect()]
    assert as_rows(I.benchmark_like_documents(spark, sf_small)) == by_brute_force(docs, target)


@pytest.mark.parametrize("longest_run", [1, 3])
def test_longer_runs_and_repeated_texts(spark, longest_run):
    texts = [f"Word{i % 7} é {i % 3}th " * (i % 12) for i in range(300)]
    target = documents(spark, ["word1 é 1th", None, ""])
    found = I.resample(documents(spark, texts), target, longest_run=longest_run)
    assert as_rows(found) == by_brute_force(list(enumerate(texts)), ["word1 é 1th"], longest_run)


def test_target_texts_are_drawn_more_often(spark):
    texts = [("sky blue cloud rain " if i % 2 else "stock bond share price ") * 6 for i in range(2000)]
    drawn = I.resample(documents(spark, texts), documents(spark, ["blue sky and rain from a cloud"] * 10)).where("rank IS NOT NULL").collect()
    assert len(drawn) == 200
    assert sum(r.doc_id % 2 for r in drawn) > 150


def test_ranks_of_ties_and_skewed_partitions(spark):
    rows = spark.range(20_000, numPartitions=7).selectExpr("id % 3 AS low", "-id AS high", "'x' AS own").coalesce(3)
    found = I.exact_ranks(rows, ["low", "high"], "place").orderBy("place").collect()
    assert [r.place for r in found] == list(range(1, 20_001))
    assert [(r.low, r.high) for r in found] == sorted((r.low, r.high) for r in found)


def test_odd_rows(spark):
    found = I.resample(odd_documents(spark), no_documents(spark)).collect()
    assert len(found) == 15
    assert [(r.n_features, r.weight, r.score, r.rank) for r in found if r.doc_id is None] == [(0, 0, None, None)]
    assert I.resample(no_documents(spark), no_documents(spark)).count() == 0
