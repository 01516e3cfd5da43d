"""Command line: listing answers and writing one."""

from __future__ import annotations

from reelake.__main__ import main


def test_list_names_the_answers(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "most_rated_titles" in names and "ingest_block_ratings" in names
    assert not any(n.startswith("session_") for n in names)


def test_answer_writes_parquet(spark, sf_small, scratch):
    out = f"{scratch}/catalog_size"
    assert main(["answer", "catalog_size", "--raw", sf_small, "--out", out]) == 0
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    from reelake import answers

    assert got == sorted(tuple(r) for r in answers.catalog_size(spark, sf_small).collect())


def test_erase_writes_every_table(spark, sf_small, scratch):
    ratings = spark.read.parquet(f"{sf_small}/review_rows.parquet").selectExpr("'Amazon' AS company", "try_cast(customer_id AS bigint) AS customer_id")
    ratings.limit(3).write.parquet(f"{scratch}/requests")
    assert main(["erase", "--raw", sf_small, "--requests", f"{scratch}/requests", "--out", f"{scratch}/new"]) == 0
    for name in ("staging/rating_lines", "staging/review_rows", "bronze/rating_netflix", "bronze/rating_amazon", "silver/rating", "gold/rating_fact"):
        assert spark.read.parquet(f"{scratch}/new/{name}").count() > 0
