"""Same-named files, very large sums, spread archives and replaced raw tables."""

from __future__ import annotations

import collections
import os
import shutil
import zipfile

from reelake import answers
from reelake.plans import questions as q
from reelake.plans.star import Star
from reelake.sources.blocks import block_ratings, tag_block_lines
from reelake.sources.lines import read_text_lines


def _deliver(scratch):
    # Two invented deliveries whose files share a name.
    for day, product in (("day1", 1), ("day2", 2)):
        os.makedirs(f"{scratch}/landing/{day}")
        with open(f"{scratch}/landing/{day}/ratings.txt", "w", encoding="utf-8") as f:
            f.write(f"{product}:\n10,3,2005-01-01\n1{product},4,2005-01-02\n")
    return {("1", "10"), ("1", "11"), ("2", "10"), ("2", "12")}


def test_files_that_share_a_name_keep_their_own_headers(spark, scratch):
    expected = _deliver(scratch)
    rows = block_ratings(tag_block_lines(read_text_lines(spark, f"{scratch}/landing/*"))).collect()
    assert len(rows) == 4 and {(r.product_id, r.customer_id) for r in rows} == expected


def test_rating_comparison_of_very_large_sums(spark):
    n = 10**13
    rated = spark.createDataFrame([("Amazon", 4 * n), ("Amazon", 2 * n), ("Netflix", 2 * n)], "company string, star_rating long")
    row = q.rating_comparison(rated).first()
    assert (row.base_avg, row.other_avg, row.avg_ratio) == (3.0 * n, 2.0 * n, 1.5)
    totals = spark.createDataFrame([(4 * n, n, 3 * n, n)], "sb long, cb long, so long, co long")
    ratio = totals.select(q.half_up_ratio(q.exact_product("sb", "co"), q.exact_product("cb", "so"))).first()[0]
    assert ratio == 1.33


def test_replaced_raw_tables_give_new_answers(spark, sf_small, scratch):
    folder = f"{scratch}/raw"
    os.makedirs(folder)
    for name in answers.RAW_TABLES:
        shutil.copyfile(f"{sf_small}/{name}.parquet", f"{folder}/{name}.parquet")
    before = {r.company: r.movie_count for r in answers.catalog_size(spark, folder).collect()}
    titles = spark.createDataFrame([("movie_titles_001.csv", 1, "1,2000,Only one")], "file_name string, line_no long, line string")
    titles.coalesce(1).write.parquet(f"{scratch}/new")
    part = next(f for f in os.listdir(f"{scratch}/new") if f.endswith(".parquet"))
    os.chmod(f"{folder}/title_lines.parquet", 0o644)
    shutil.copyfile(f"{scratch}/new/{part}", f"{folder}/title_lines.parquet")
    after = {r.company: r.movie_count for r in answers.catalog_size(spark, folder).collect()}
    assert before["Netflix"] > 1 and after["Netflix"] == 1 and after["Amazon"] == before["Amazon"]


def test_sql_over_lake_and_star(spark, sf_small):
    star = Star.read(spark, sf_small)
    counted = star.lake.sql("SELECT company, count(*) n FROM movies GROUP BY company").collect()
    assert {r.company: r.n for r in counted} == dict(collections.Counter(r.company for r in star.lake.movies.collect()))
    joined = "SELECT count(*) FROM rating_fact JOIN product_dim ON product_surrogate_key = product_dim.surrogate_key"
    assert star.sql(joined).first()[0] == star.rating_fact.count() > 0
