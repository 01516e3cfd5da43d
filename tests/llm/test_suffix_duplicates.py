import hashlib
import random

from reelake.llm import suffix_duplicates as S
from reelake.llm.common import read_table
from tests.llm.builders import documents, no_documents, odd_documents


def by_brute_force(docs):
    first: dict = {}
    texts = {i: (t or "").encode() for i, t in docs}
    for i in sorted(texts):
        for at in range(len(texts[i]) - 49):
            first.setdefault(texts[i][at : at + 50], i)
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for at in range(len(t) - 49):
            if first[t[at : at + 50]] < i:
                gone[at : at + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_corpus_equals_brute_force(spark, sf_small):
    docs = read_table(spark, sf_small, "documents").select("doc_id", "text").collect()
    found = {r[0]: tuple(r[1:]) for r in S.document_suffix_duplicates(spark, sf_small).collect()}
    assert found == by_brute_force([tuple(r) for r in docs])


def test_every_shift_and_length(spark):
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choice("ab é") for _ in range(n))
    shared = letters(300)
    texts = [letters(k) + shared[k : k + n] + letters(5) for k in range(7) for n in (40, 49, 50, 51, 53, 120)]
    texts += [shared, shared, "ab" * 100, "ab" * 60, "a" * 49, "a" * 49, "a" * 50, "b" + "a" * 50]
    rows = S.cut_repeated_strings(documents(spark, texts)).collect()
    found = {r.doc_id: (len(r.text.encode()), r.cut.n_removed, r.cut.n_spans, hashlib.sha256(r.cut.kept).hexdigest()) for r in rows}
    assert found == by_brute_force(enumerate(texts))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = S.cut_repeated_strings(docs).collect()
    assert len(rows) == 15 and all(r.cut.kept == (r.text or "").encode() for r in rows)
    assert S.cut_repeated_strings(no_documents(spark)).count() == 0


def test_few_suffixes_are_sorted(spark):
    rng = random.Random(5)
    text = "".join(rng.choice("abcdefgh ") for _ in range(40_000))  # made up for the test
    rows = documents(spark, [text, text[7:] + "."]).selectExpr("doc_id", "xxhash64(text) AS text_hash", "CAST(text AS BINARY) AS text")
    suffixes = S.sampled_suffixes(rows, S.repeated_marks(rows))
    assert 0 < suffixes.count() < 2 * len(text) / 12


def test_a_common_string_in_more_rows_than_are_compared_at_once(spark, monkeypatch):
    monkeypatch.setattr(S, "_ROWS_AT_ONCE", 3)
    common = "a line that many of the documents made up for this test have in common. "
    texts = [f"{i} {common}{i % 3} and one of three endings, each of some length too" for i in range(40)]
    rows = S.cut_repeated_strings(documents(spark, texts)).collect()
    found = {r.doc_id: (len(r.text.encode()), r.cut.n_removed, r.cut.n_spans, hashlib.sha256(r.cut.kept).hexdigest()) for r in rows}
    assert found == by_brute_force(enumerate(texts))
