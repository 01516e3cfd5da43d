import re

from reelake.llm import quality as Q
from tests.llm.builders import documents, no_documents, odd_documents


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {w for w in set(windows) if windows.count(w) > 1} if len(windows) < 500 else set(windows)
    covered = {i + k for i, w in enumerate(windows) if w in repeated for k in range(5)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(x in lines[:i] for i, x in enumerate(lines)),
        len(covered),
    )


def test_measurements_equal_a_plain_count(spark):
    rows = Q.rule_ledger(odd_documents(spark)).select("text", "ledger.*").collect()
    assert len(rows) == 15
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_hand(r.text)


def test_policies_read_only_the_stored_bits(spark):
    clean = "The quick brown fox jumps over a lazy dog near the old river bank today."
    noisy = " ".join(f"{w}%%%" for w in clean.split())
    doubled = " ".join(f"{w} {w}" for w in clean.split())
    docs = documents(spark, [clean, noisy, doubled, "too short", clean + " " + clean])
    ledger = Q.rule_ledger(docs).cache()
    kept = lambda policy: {r.doc_id for r in ledger.where(Q.passes(ledger["ledger"]["failures"], Q.POLICIES[policy])).collect()}
    assert kept("base") == {0, 1, 2}
    assert kept("v1") == {0, 2}
    assert kept("v2") == {0}
    ablation = {r.rule: (r.n_failed, r.n_only_this_rule) for r in Q.rule_ablation(ledger).collect()}
    assert ablation == {
        "few_words": (1, 1),
        "repeated_windows": (1, 1),
        "symbols": (1, 1),
        "repeated_lines": (0, 0),
        "doubled_words": (1, 1),
    }


def test_filter_keeps_columns_and_takes_empty_tables(spark):
    docs = odd_documents(spark)
    assert Q.keep_good_documents(docs).schema == docs.schema
    assert Q.keep_good_documents(no_documents(spark)).count() == 0
    assert Q.rule_ablation(Q.rule_ledger(no_documents(spark))).count() == 0
