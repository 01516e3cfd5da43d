from collections import defaultdict

from pyspark.sql import functions as F

from reelake.llm.common import labelled_sample

SCHEMA = "doc_id long, text string, mark string, _rows int"


def test_takes_the_ids_with_the_least_hashes(spark):
    rows = [(i, f"text {i}", "rare" if i % 50 == 0 else "hot", 0) for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    by_label = defaultdict(list)
    for r in docs.select("mark", "text", F.xxhash64("doc_id").alias("h")).collect():
        by_label[r.mark].append((r.h, r.text))
    for per_class in (1, 40, 100):
        expected = {(text, mark) for mark, found in by_label.items() for _, text in sorted(found)[:per_class]}
        found = labelled_sample(docs, "mark", per_class)
        assert len(found) == len(expected) and set(found) == expected


def test_odd_rows(spark):
    rows = [(1, "b", "x", 0), (1, "a", "x", 0), (1, "a", "x", 0), (1, "a", "y", 0), (2, None, "x", 0), (3, "c", None, 0), (None, "d", "x", 0), (4, "", "x", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(labelled_sample(docs, "mark", 10)) == [("", "x"), ("a", "x"), ("a", "y")]
    assert labelled_sample(docs.where("false"), "mark", 10) == []
