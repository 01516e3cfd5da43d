"""Predictions of each customer's latest rating, on ratings made up for the test."""

from __future__ import annotations

import datetime as dt

from reelake.plans.taste import predict_latest_ratings, split_latest

SCHEMA = "customer_id bigint, product_id string, review_date date, star_rating int"


def day(n: int) -> dt.date:
    return dt.date(2005, 1, 1) + dt.timedelta(n)


def test_latest_is_by_date_then_product(spark):
    rows = [(1, "a", day(1), 3), (1, "b", day(2), 4), (1, "c", day(2), 5), (2, "a", day(1), 1)]
    earlier, latest = split_latest(spark.createDataFrame(rows, SCHEMA))
    assert [(r.customer_id, r.product_id) for r in latest.collect()] == [(1, "c")]
    assert sorted((r.customer_id, r.product_id) for r in earlier.collect()) == [(1, "a"), (1, "b"), (2, "a")]


def test_two_tastes_are_told_apart(spark):
    # Two camps of customers: each likes half of the films; product "new" has one rating only.
    rows = [(c, f"p{p}", day((c * 7 + p * 3) % 11), 5 if c % 2 == p % 2 else 1) for c in range(20) for p in range(8)]
    rows.append((0, "new", day(99), 5))
    got = {r.customer_id: r for r in predict_latest_ratings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 20
    assert all(abs(r.predicted - r.star_rating) < 1 for c, r in got.items() if c)
    assert got[0].product_id == "new" and 1 <= got[0].predicted <= 5


def test_no_ratings(spark):
    assert predict_latest_ratings(spark.createDataFrame([], SCHEMA)).collect() == []
