"""Star loads: upsert actions and keys, reruns, calendar, fact reconciliation, repeatable caps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelake.plans import warehouse as wh
from reelake.schemas import MOVIES, PRODUCT_DIM, RATINGS, TIME_DIM


def _movies(spark, rows):
    return spark.createDataFrame(rows, MOVIES)


STORED = [
    (10, "A1", 0, "Alpha (old)", "Amazon"),
    (11, "2", None, "Beta", "Netflix"),
    (12, "3", 1999, "Gamma", "Netflix"),
    (15, "9", 1990, "Retired", "Netflix"),
]
INCOMING = [
    ("A1", 0, "Alpha", "Amazon"),
    ("2", 2001, "Beta", "Netflix"),
    ("3", 1999, "Gamma", "Netflix"),
    ("3", 1999, "Gamma", "Netflix"),
    ("A7", 0, "New one", "Amazon"),
    ("4", None, None, "Netflix"),
]


def test_diff_labels_each_incoming_key(spark):
    stored = spark.createDataFrame(STORED, PRODUCT_DIM)
    diff = wh.diff_product_dimension(wh.incoming_products(_movies(spark, INCOMING)), stored)
    got = {(r.product_id, r.company): (r.action, r.surrogate_key) for r in diff.collect()}
    assert got == {
        ("A1", "Amazon"): ("update", 10),
        ("2", "Netflix"): ("update", 11),
        ("3", "Netflix"): ("unchanged", 12),
        ("A7", "Amazon"): ("insert", None),
        ("4", "Netflix"): ("insert", None),
    }


def test_upsert_keeps_keys_adds_new_keys_and_rerun_changes_nothing(spark):
    stored = spark.createDataFrame(STORED, PRODUCT_DIM)
    movies = _movies(spark, INCOMING)
    first = wh.upsert_product_dimension(movies, stored)
    rows = {r.surrogate_key: tuple(r) for r in first.collect()}
    assert rows[10] == (10, "A1", 0, "Alpha", "Amazon")
    assert rows[11] == (11, "2", 2001, "Beta", "Netflix")
    assert rows[15] == (15, "9", 1990, "Retired", "Netflix")
    new_keys = sorted(k for k in rows if k not in (10, 11, 12, 15))
    assert len(new_keys) == 2 and min(new_keys) > 15
    snapshot = spark.createDataFrame(first.collect(), PRODUCT_DIM)
    second = wh.upsert_product_dimension(movies, snapshot)
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, snapshot.collect()))


def test_new_keys_do_not_depend_on_partitioning(spark):
    stored = spark.createDataFrame(STORED, PRODUCT_DIM)
    incoming = INCOMING + [(str(100 + i), 2000, f"T{i}", "Netflix") for i in range(50)]
    results = []
    for parts in (1, 7):
        movies = _movies(spark, incoming).repartition(parts)
        results.append(sorted(map(tuple, wh.upsert_product_dimension(movies, stored.repartition(parts)).collect())))
    assert results[0] == results[1]


def test_capped_product_load_is_repeatable(spark):
    stored = spark.createDataFrame(STORED, PRODUCT_DIM)
    incoming = INCOMING + [(str(100 + i), 2000, f"T{i}", "Netflix") for i in range(30)]
    outs = [
        sorted(map(tuple, wh.capped_product_load(_movies(spark, incoming).repartition(p), stored, 5).collect()))
        for p in (1, 5)
    ]
    assert outs[0] == outs[1]
    new = [r for r in outs[0] if r[0] > 15]
    assert sum(1 for r in new if r[4] == "Netflix") <= 5 and sum(1 for r in new if r[4] == "Amazon") <= 5


def _time_dim(spark):
    days = [dt.date(1995, 1, 1), dt.date(1995, 1, 2)]
    rows = [(int(d.strftime("%Y%m%d")), d, d.month, d.year, d.day, 1, 1, "x", "x", "x", "x", 1) for d in days]
    return spark.createDataFrame(rows, TIME_DIM)


def test_time_dimension_adds_only_missing_days_and_rerun_adds_nothing(spark):
    stored = _time_dim(spark)
    cal = wh.build_calendar(spark)
    first = wh.load_time_dimension(cal, stored)
    assert first.count() == 7670
    assert first.where(F.col("calendar_date") == dt.date(1995, 1, 1)).first().day_abbr == "x"
    key = first.where(F.col("calendar_date") == dt.date(1995, 11, 1)).first().surrogate_key
    assert key == 19951101
    again = wh.load_time_dimension(cal, spark.createDataFrame(first.collect(), TIME_DIM))
    assert again.count() == 7670
    assert wh.build_calendar(spark, dt.date(2001, 1, 2), dt.date(2001, 1, 1)).count() == 0


def test_fact_plus_unmatched_equals_ratings(spark):
    product = spark.createDataFrame([(1, "1", 2000, "A", "Netflix"), (2, "A1", 0, "B", "Amazon")], PRODUCT_DIM)
    time_dim = wh.load_time_dimension(wh.build_calendar(spark), _time_dim(spark))
    ratings = spark.createDataFrame(
        [
            ("1", 5, 4, dt.date(2005, 1, 1), "Netflix"),
            ("1", 5, 4, dt.date(2005, 1, 1), "Netflix"),
            ("1", 6, 3, dt.date(2016, 1, 1), "Netflix"),
            ("A1", 7, None, dt.date(2010, 1, 1), "Amazon"),
            ("1", 8, 2, dt.date(2005, 1, 1), "Amazon"),
            (None, 9, 2, dt.date(2005, 1, 1), "Amazon"),
            ("A1", 9, 2, None, "Amazon"),
        ],
        RATINGS,
    )
    fact = wh.load_rating_fact(ratings, product, time_dim)
    unmatched = wh.rating_fact_unmatched(ratings, product, time_dim)
    assert fact.count() + unmatched.count() == ratings.count()
    assert sorted(r.reason for r in unmatched.collect()) == ["no_date", "no_date", "no_product", "no_product"]
    rec = {r.company: tuple(r)[1:] for r in wh.fact_load_reconciliation(ratings, product, time_dim).collect()}
    assert rec == {"Netflix": (3, 2, 0, 1), "Amazon": (4, 1, 2, 1)}


def test_capped_fact_load_is_repeatable_sub_bag(spark):
    product = spark.createDataFrame([(1, "1", 2000, "A", "Netflix")], PRODUCT_DIM)
    time_dim = wh.load_time_dimension(wh.build_calendar(spark), _time_dim(spark))
    rows = [("1", i % 7, i % 5 + 1, dt.date(2005, 1, 1 + i % 20), "Netflix") for i in range(200)]
    ratings = spark.createDataFrame(rows, RATINGS)
    outs = [
        sorted(map(tuple, wh.capped_fact_load(ratings.repartition(p), product, time_dim, 17).collect())) for p in (1, 6)
    ]
    assert outs[0] == outs[1] and len(outs[0]) == 17
    full = [tuple(r) for r in wh.load_rating_fact(ratings, product, time_dim).collect()]
    for row in set(outs[0]):
        assert outs[0].count(row) <= full.count(row)
