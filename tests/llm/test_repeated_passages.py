import random

from reelake.llm import repeated_passages as R
from tests.llm.builders import documents, no_documents, odd_documents


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_chunks_join_to_the_text_and_resist_shifts():
    rng = random.Random(1)
    text = prose(rng, 400).encode()
    cuts = R.chunk_starts(text).tolist()
    assert b"".join(text[a:b] for a, b in zip(cuts, cuts[1:])) == text
    chunks = lambda t: {t[a:b].strip() for a, b in zip(R.chunk_starts(t).tolist(), R.chunk_starts(t).tolist()[1:])}
    moved = text[:900] + b"inserted " + text[900:]
    assert len(chunks(text) - chunks(moved)) <= 3
    assert R.chunk_starts(b"x").tolist() == [0, 1]
    wide = "".join(rng.choice("漢字仮名交じり文") for _ in range(300)).encode()
    cuts = R.chunk_starts(wide).tolist()
    assert len(cuts) > 5 and all(wide[a:b].decode() for a, b in zip(cuts, cuts[1:]))


def test_passages_go_from_all_documents_but_the_first(spark):
    rng = random.Random(2)
    passage = prose(rng, 60)
    texts = [prose(rng, 100) for _ in range(30)]
    holders = [4, 9, 17, 28]
    for i in holders:
        words = texts[i].split()
        at = rng.randrange(1, 99)
        texts[i] = " ".join([*words[:at], passage, *words[at:]])
    rows = {r.doc_id: r for r in R.cut_repeated_passages(documents(spark, texts)).collect()}
    for i, r in rows.items():
        if i in holders[1:]:
            assert r.cut.n_spans == 1 and r.cut.n_removed > 0.5 * len(passage)
            assert len(r.cut.text.encode()) == len(r.text.encode()) - r.cut.n_removed
            assert passage[150:250] not in r.cut.text
        else:
            assert r.cut.text == r.text and r.cut.n_removed == 0


def test_exact_copies_go_whole_and_short_phrases_stay(spark):
    rng = random.Random(3)
    text = prose(rng, 80)
    phrase = prose(rng, 6)
    texts = [text, text, f"{prose(rng, 40)} {phrase} {prose(rng, 40)}", f"{prose(rng, 40)} {phrase} {prose(rng, 40)}"]
    rows = R.cut_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.cut.text for r in rows] == [text, "", texts[2], texts[3]]


def test_text_of_phrases_from_many_documents_stays_whole(spark):
    rng = random.Random(4)
    texts, phrases = [prose(rng, 60) for _ in range(40)], []
    for text in map(str.encode, texts):
        cuts = R.chunk_starts(text).tolist()
        phrases.append(max((text[a:b] for a, b in zip(cuts, cuts[1:]) if b - a < 60), key=len).decode().strip())
    texts.append(" ".join(phrases))
    rows = R.cut_repeated_passages(documents(spark, texts)).collect()
    assert all(r.cut.text == r.text for r in rows)


def test_a_repeated_run_goes_to_both_of_its_ends():
    rng = random.Random(5)
    text = prose(rng, 200).encode()
    for n in (12, 13, 20, 200):
        part = b" ".join(text.split()[:n])
        _, start, end, _ = R._text_windows(R.pa.array([part]), 12, 5)
        assert R._joined([{"start": a, "end": b} for a, b in zip(start, end)]) == [{"start": 0, "end": len(part)}]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    out = R.cut_repeated_passages(docs)
    assert out.columns == [*docs.columns, "cut"]
    rows = out.collect()
    assert len(rows) == 15 and all(r.cut.text == r.text for r in rows)
    assert R.cut_repeated_passages(no_documents(spark)).count() == 0
