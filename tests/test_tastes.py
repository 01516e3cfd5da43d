"""Standing of titles, launch catalogs, rings, fair scores and search against plain Python."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelake import answers as A
from reelake.plans import fans, search

MOVIES = "product_id string, year_released int, title string, company string"
RATINGS = "product_id string, customer_id long, star_rating int, review_date date, company string"


def liked_titles(spark, folder):
    """{(company, title): customers who like it}, from the silver tables."""
    titles = defaultdict(set)
    for m in A.conform_movies(spark, folder).collect():
        if m.title is not None and m.product_id is not None:
            titles[m.company, m.product_id].add(m.title)
    found = defaultdict(set)
    for r in A.conform_ratings(spark, folder).collect():
        if r.customer_id is not None and (r.star_rating or 0) >= 4:
            for title in titles.get((r.company, r.product_id), ()):
                found[r.company, title].add(r.customer_id)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_authority_equals_powers_of_a_matrix(spark, data_root, folder):
    liked = liked_titles(spark, f"{data_root}/{folder}")
    expected = {}
    for company in {c for c, _ in liked}:
        titles = [key for key in liked if key[0] == company]
        customers = {c: i for i, c in enumerate(set().union(*(liked[t] for t in titles)))}
        likes = np.zeros((len(titles), len(customers)))
        for row, title in enumerate(titles):
            likes[row, [customers[c] for c in liked[title]]] = 1
        weight = np.ones(len(titles))
        for _ in range(10):
            weight = likes @ (likes.T @ weight)
        expected |= {t: (len(liked[t]), w) for t, w in zip(titles, weight / weight.sum())}
    found = {(r.company, r.title): (r.fans, r.authority) for r in A.title_authority(spark, f"{data_root}/{folder}").collect()}
    assert found.keys() == expected.keys()
    for key, (n, share) in expected.items():
        assert found[key] == (n, pytest.approx(share, rel=1e-9))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_launch_catalog_equals_plain_picking(spark, data_root, folder):
    liked = defaultdict(set)
    for (company, title), customers in liked_titles(spark, f"{data_root}/{folder}").items():
        liked[title] |= {(company, c) for c in customers}
    pleased, expected = set(), []
    while len(expected) < 50:
        best = min(liked, key=lambda t: (-len(liked[t] - pleased), t.encode()))
        new = len(liked[best] - pleased)
        if not new:
            break
        pleased |= liked[best]
        expected.append((len(expected) + 1, best, len(liked[best]), new, len(pleased)))
    assert [tuple(r) for r in A.launch_catalog(spark, f"{data_root}/{folder}").orderBy("pick").collect()] == expected


def test_launch_catalog_ends_when_all_are_pleased(spark):
    movies = spark.createDataFrame([("1", 0, "b", "X"), ("2", 0, "a", "X"), ("1", 0, "a", "Y"), ("3", 0, None, "X")], MOVIES)
    rows = [("1", 1, 5, None, "X"), ("2", 1, 4, None, "X"), ("1", 1, 4, None, "Y"), ("1", 2, 3, None, "X"), ("3", 3, 5, None, "X"), ("1", None, 5, None, "X")]
    found = fans.launch_catalog(movies, spark.createDataFrame(rows + rows, RATINGS)).collect()
    assert [tuple(r) for r in found] == [(1, "a", 2, 2, 2)]
    assert fans.launch_catalog(movies.limit(0), spark.createDataFrame(rows, RATINGS)).count() == 0
    assert fans.title_authority(movies.limit(0), spark.createDataFrame(rows, RATINGS)).count() == 0


def peeled(parts):
    """{customer: (level, occasions)} by removing the weakest members again and again."""
    out, k = {}, 2
    while parts:
        while True:
            customers, occasions = Counter(c for c, _ in parts), Counter(o for _, o in parts)
            kept = {(c, o) for c, o in parts if customers[c] >= k and occasions[o] >= k}
            if kept == parts:
                break
            parts = kept
        out |= {c: (k, n) for c, n in Counter(c for c, _ in parts).items()}
        k += 1
    return out


def test_rings_of_odd_rows(spark, sf_odd):
    known = {((r.company, r.customer_id), (r.company, r.product_id, r.review_date)) for r in A.conform_ratings(spark, sf_odd).collect()
             if None not in (r.customer_id, r.product_id, r.review_date)}
    found = {(r.company, r.customer_id): (r.ring_level, r.occasions) for r in A.reviewer_rings(spark, sf_odd).collect()}
    assert found == peeled(known)


def test_search_by_hand(spark, scratch):
    texts = [("Slow", "and slow<br />boring"), (None, "A classic!"), ("boring", None), (None, None), ("boring", None)]
    rows = [("f", n, f"R{n}", "p", head, body) for n, (head, body) in enumerate(texts)]
    reviews = spark.createDataFrame(rows, "file_name string, line_no long, review_id string, product_id string, review_headline string, review_body string")
    search.write_search_index(reviews, f"{scratch}/index")
    found = search.search_reviews(spark, f"{scratch}/index", ["boring SLOW slow", "nothing", ""], k=2).collect()

    mean = (4 + 2 + 1 + 0 + 1) / 5
    score = lambda n, f, length: math.log(1 + (5 - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)
    expected = [("boring SLOW slow", 1, 0, score(1, 2, 4) + score(3, 1, 4)), ("boring SLOW slow", 2, 2, score(3, 1, 1))]
    assert [(r.question, r.result_rank, r.line_no, r.score) for r in found] == [(*e[:3], pytest.approx(e[3], abs=1e-6)) for e in expected]


def test_a_round_of_authority_moves_numbers_alone(spark):
    likes = spark.range(100).selectExpr("id % 9 AS taste", "2L AS customers", "id % 7 AS number")
    weights = spark.range(7).selectExpr("id AS number", "1.0D AS weight")
    step = fans._next_weights(likes, weights)
    assert step._jdf.queryExecution().executedPlan().toString().count("Join") == 1
    assert sum(r.weight for r in step.collect()) == sum(2 * n * n for n in (12, *[11] * 8))


def test_postings_carry_the_number_of_a_review_alone(spark, scratch):
    reviews = spark.createDataFrame([("f", 1, "R", "p", "slow", "Slow film")], "file_name string, line_no long, review_id string, product_id string, review_headline string, review_body string")
    search.write_search_index(reviews, f"{scratch}/index")
    postings = spark.read.parquet(f"{scratch}/index/postings")
    assert sorted(map(tuple, postings.select("word", "times", "length").collect())) == [("film", 1, 3), ("slow", 2, 3)]
    assert set(postings.columns) == {"review", "word", "times", "length"}
