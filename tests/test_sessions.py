"""Sessions of reviewers by hand, and as a stream whose late files join what was apart."""

import datetime as dt

from reelake.plans.sessions import reviewer_sessions, sessions_of
from reelake.schemas import RATED_DAYS, RATINGS


def day(n):
    return dt.date(2004, 1, 1) + dt.timedelta(n)


EARLY = [("p", 1, 5, day(0), "X"), ("q", 1, None, day(60), "X"), ("q", 1, 2, day(60), "X"), ("p", 1, 5, day(0), "Y"), ("p", 2, 5, None, "X"), ("p", None, 5, day(0), "X")]
LATE = [(None, 1, 5, day(30), "X"), ("p", 1, 5, day(91), "X"), ("p", 3, 5, day(5), "X")]
EXPECTED = [
    ("X", 1, day(0), day(60), 4, 2),
    ("X", 1, day(91), day(91), 1, 1),
    ("X", 3, day(5), day(5), 1, 1),
    ("Y", 1, day(0), day(0), 1, 1),
]


def test_sessions_by_hand(spark):
    assert sorted(map(tuple, reviewer_sessions(spark.createDataFrame(EARLY + LATE, RATINGS)).collect())) == EXPECTED
    apart = reviewer_sessions(spark.createDataFrame(EARLY, RATINGS)).where("company = 'X'").collect()
    assert sorted(map(tuple, apart)) == [("X", 1, day(0), day(0), 1, 1), ("X", 1, day(60), day(60), 2, 1)]


def test_days_of_a_reviewer_are_shuffled_once(spark):
    days = spark.createDataFrame([("X", 1, day(0), "p", 1)], RATED_DAYS)
    plan = sessions_of(days)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
