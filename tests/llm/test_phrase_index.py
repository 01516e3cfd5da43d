import hashlib
import re

from reelake.llm import phrase_index as P
from reelake.llm.common import read_table
from tests.llm.builders import documents, no_documents, odd_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def by_brute_force(docs, items):
    windows: dict = {}
    for item, text in items:
        w = words_of(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        w, hit, found = words_of(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if (x := windows.get(tuple(w[i : i + n]))) is not None:
                    hit |= set(range(i, i + n))
                    found |= x
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(w), len(hit), len(found), digest, bool(hit)))
    return sorted(out)


def test_corpus_equals_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
    items = [(r.item_id, r.text) for r in read_table(spark, folder, "benchmark").collect()]
    expected = by_brute_force(docs, items)
    assert sum(r[-1] for r in expected) > 5
    assert sorted(map(tuple, P.document_contamination(spark, folder).collect())) == expected


def test_short_items_repeated_words_and_overlaps(spark):
    texts = [
        "alpha beta gamma",
        "so: Alpha, BETA gamma! and alpha beta",
        "the the the the",
        " ".join(f"n{i}" for i in range(30)),
        " ".join(f"n{i}" for i in range(5, 25)) + " x " + " ".join(f"n{i}" for i in range(12)),
        "nothing here",
    ]
    items = [(1, "beta gamma"), (2, "the the"), (3, " ".join(f"n{i}" for i in range(3, 20))), (4, None), (5, "?!"), (6, "absent word"), (1, "the the")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = P.find_benchmark_items(documents(spark, texts), table).orderBy("doc_id").collect()
    expected = by_brute_force(enumerate(texts), items)
    assert [(r.doc_id, r.n_words, r.n_hit, len(r["items"])) for r in found] == [r[:4] for r in expected]


def test_near_matches_allow_moved_words(spark):
    item = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    texts = ["one two three four five six", "one two extra three four five six", "six five four three two one zero", "one two"]
    rows = P.find_benchmark_items(documents(spark, texts), item, slop=1).orderBy("doc_id").collect()
    assert [(r["items"], r.near_items) for r in rows] == [(["1"], []), ([], ["1"]), ([], []), ([], [])]


def test_odd_rows(spark):
    items = documents(spark, ["one two", "w", None]).selectExpr("doc_id item_id", "text")
    docs = odd_documents(spark)
    assert P.find_benchmark_items(docs, items).count() == 15
    kept = P.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.where("doc_id = 4").count() == 0
    assert P.find_benchmark_items(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert P.find_benchmark_items(no_documents(spark), items).count() == 0
