from reelake.llm import language as L
from reelake.llm.common import in_test_fold, read_table
from tests.llm.builders import no_documents, odd_documents
from pyspark.sql import functions as F
import zlib


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = read_table(spark, folder, "documents").select("doc_id", "lang")
    rows = L.document_language(spark, folder).join(truth, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    accepted = [r for r in rows if not r.rejected]
    assert sum(r.lang == r.lang_pred for r in accepted) >= 0.98 * len(accepted)


def test_odd_rows(spark):
    model = L.train_language_model([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 20)
    rows = L.identify_language(odd_documents(spark), model).select("text", "language.*").collect()
    assert len(rows) == 15
    for r in rows:
        has_letter = any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred in ("en", "de")) == has_letter
        assert 0 <= r.score <= 1
    assert L.identify_language(no_documents(spark), model).count() == 0


def test_no_labels_gives_unknown():
    model = L.train_language_model([])
    assert model.languages == ["und"] and model.probabilities(b"some text").tolist() == [1.0]


def test_fold_is_the_checksum_of_the_id(spark):
    rows = spark.range(50).select("id", in_test_fold(F.col("id")).alias("held")).collect()
    assert all(r.held == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in rows)
