"""Small document tables built in the tests. All texts are invented."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, word string, size long, n_words long"

ODD_TEXTS = [
    None,
    "",
    "   \n\t ",
    "one",
    "one two",
    "é ü 漢字    x",
    "a b c d e a b c d e\na b c d e",
    "# $ % text | with < many > symbols & more *",
    "same line here\nsame line here\nsame line here\nsame line here\nother",
    "word " * 30_000,
    "x" * 200_000,
    "<|startoftext|>Hello<|endoftext|> it's WORLD'S 123",
]


def documents(spark: SparkSession, texts: list, first_id: int = 0, **columns) -> DataFrame:
    """Documents with the given texts; the columns after n_chars clash with names used inside."""
    rows = [
        (i + first_id, t, columns.get("lang", "en"), columns.get("sources", ["s"])[i % len(columns.get("sources", ["s"]))], len(t or ""), "own", -1, -2)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Odd texts, one row with only NULLs, and rows that occur twice."""
    docs = documents(spark, ODD_TEXTS)
    nulls = spark.createDataFrame([(None,) * 8], SCHEMA)
    return docs.unionByName(nulls).unionByName(docs.where("doc_id in (4, 6)"))


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
