import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.builders import odd_documents


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklm") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_each_decision_takes_effect(spark, tmp_path):
    rng = random.Random(6)
    clean = [prose(rng, 120) for _ in range(20)]
    leak, passage = prose(rng, 40), prose(rng, 60)
    near = clean[3].rsplit(" ", 2)[0] + " changed end"
    texts = [*clean, "too short", near, f"{clean[4][:300]} {leak}", f"{prose(rng, 80)} {passage}", f"{prose(rng, 80)} {passage}", None]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = docs.cache()
        left.append({r.doc_id for r in docs.collect()})
    assert left[0] == set(range(25)) - {20}
    assert left[1] == left[0] - {21}
    assert left[2] == left[1] and passage[100:200] not in docs.where("doc_id = 24").first().text
    assert left[3] == left[2] - {22}
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= left[3] and len(mixed) > len(left[3])

    # The mix, with its own column `copy` and one that steps use inside, can go through again.
    again = corpus_pipeline.run(spark, str(tmp_path)).withColumn("_cut", F.lit("own"))
    for _, stage in corpus_pipeline.STAGES:
        again = stage(spark, again, str(tmp_path)).cache()
    assert again.columns == ["doc_id", "text", "lang", "source", "n_chars", "_cut", "copy"]
    assert {r.doc_id for r in again.collect()} <= left[3] and again.count() > 0


def test_stages_take_odd_rows(spark, tmp_path):
    spark.createDataFrame([(None, None), (1, "never seen anywhere")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = odd_documents(spark)
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).collect()
        stage(spark, docs.limit(0), str(tmp_path)).collect()
