import math
import zlib
from collections import Counter

import numpy as np
import pytest

from reelake.llm import language_model as L
from reelake.llm.common import most_frequent, read_table
from tests.llm.builders import documents, no_documents, odd_documents

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def tokens(text):
    return [w.encode() for w in (text or "").translate(LOWER).replace("\x1c", "x").split(" ") if w] + [b"\n"]


def by_exact_counts(train, texts, quantise=True):
    """(n_tokens, n_known, base, score) of each text by the model's formula, with exact tables."""
    words, pairs, contexts = Counter(), Counter(), Counter()
    for t in train:
        words.update(t)
        pairs.update(zip([b"", *t], t))
    contexts.update(words)
    contexts[b""] = len(train)
    n, v = sum(words.values()), len(words)
    out = []
    for t in texts:
        base = score = 0.0
        for a, b in zip([b"", *t], t):
            share = (words[b] + 1) / (n + v + 1)
            c = contexts[a]
            k = c**0.9 if c else 1
            seen = max((x for x in L._LEVELS.tolist() if x <= pairs[a, b]), default=0)
            base += math.log10(share)
            score += math.log10(seen / (c + k) if seen else k / (c + k) * share)
        out.append((len(t), sum(words[w] > 0 for w in t), base, score))
    return out


@pytest.mark.parametrize("frequent_words, piece", [(0, 1), (100, 1 << 27), (10_000, 1)])
def test_scores_equal_exact_counts(spark, frequent_words, piece):
    train = [" ".join(f"W{(i * j) % 41}" for j in range(i % 23)) for i in range(120)]
    texts = [*train[:60], "w1 new w2 new new", None, "", "w1 " * 3000]
    # The filter is so roomy that no unseen pair looks seen.
    model = L.learn(documents(spark, train), segment_text=1_000, entry_bits=500)
    assert model.segments > 3
    found = {r.doc_id: r for r in L.score_documents(documents(spark, texts), model, frequent_words, piece).collect()}
    for i, (n, known, base, score) in enumerate(by_exact_counts([tokens(t) for t in train], [tokens(t) for t in texts])):
        assert (found[i].n_tokens, found[i].n_known) == (n, known)
        assert found[i].base_score == pytest.approx(base, abs=1e-6)
        assert found[i].score == pytest.approx(score, abs=1e-6)


def test_counts_come_back_from_the_filter(spark):
    docs = documents(spark, [f"a{i} b{i} " * (1 + i % 40) for i in range(4000)])
    (segment,) = L.pair_filter(docs, 1).collect()
    filled = {0: np.frombuffer(segment.bits, np.uint64)}
    pairs = np.array([L._pairs(L._tokens(b"a%d b%d" % (i, i)))[1] for i in range(4000)])
    true = 1 + np.arange(4000) % 40
    found = L.pair_counts(pairs, 1, filled)
    least = np.array([max(x for x in L._LEVELS.tolist() if x <= c) for c in true])
    assert (found >= least).all() and (found == least).mean() > 0.97
    unseen = L._mix(np.arange(100_000, dtype=np.uint64) + np.uint64(77))
    assert (L.pair_counts(unseen, 1, filled) > 0).mean() < 0.02


def test_held_out_documents_are_likelier_than_by_single_words(spark, sf_small):
    rows = L.document_scores(spark, sf_small).collect()
    docs = read_table(spark, sf_small, "documents").collect()
    assert len(rows) == len(docs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in rows)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_odd_rows(spark):
    model = L.learn(odd_documents(spark))
    found = L.score_documents(odd_documents(spark), model).collect()
    assert len(found) == 13
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in found)
    empty = L.learn(no_documents(spark))
    assert L.score_documents(no_documents(spark), model).count() == 0
    assert {r.n_known for r in L.score_documents(odd_documents(spark), empty).collect()} == {0}


def test_most_frequent_rows(spark):
    counted = spark.range(1, 1001).withColumnRenamed("id", "n")
    for limit in (0, 1, 50, 5000):
        found = [r.n for r in most_frequent(counted, limit).collect()]
        assert len(found) <= limit
        assert sorted(found) == list(range(1001 - len(found), 1001))
    assert most_frequent(counted, 5000).count() == 1000
