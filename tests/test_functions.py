"""Column helpers: stripping, digit parsing, dates, title cleaning, exact rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelake.functions.dates import calendar_columns, yyyymmdd_key
from reelake.functions.numeric import half_up_percent, half_up_ratio
from reelake.functions.text import clean_title, digits_to_int, digits_to_long, iso_date, strip_blanks


def one(spark, col, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("r")).first().r


def test_strip_and_digits(spark):
    assert one(spark, strip_blanks("v"), " \t a b\r\n") == "a b"
    for text, want in [(" 12 ", 12), ("x", None), ("", None), ("4.5", None), ("4.0", None), ("0", 0), ("6", 6), (None, None)]:
        assert one(spark, digits_to_int("v"), text) == want
    assert one(spark, digits_to_long("v"), "99999999999") == 99999999999
    assert one(spark, digits_to_int("v"), "99999999999") is None


def test_iso_date(spark):
    for text, want in [
        ("2005-02-28", dt.date(2005, 2, 28)),
        ("2005-02-30", None),
        ("2013", None),
        ("05/06/2004", None),
        ("2005-2-3", None),
        (None, None),
    ]:
        assert one(spark, iso_date("v"), text) == want


def test_clean_title(spark):
    cases = {
        "Alpha [VHS]": "Alpha",
        "Alpha [DVD] (2004)": "Alpha",
        "Title[VHS]": "Title[VHS]",
        "Title ": "Title ",
        "alpha": "alpha",
        "A [x] B [y]": "A",
        None: None,
    }
    for text, want in cases.items():
        assert one(spark, clean_title("v"), text) == want


def test_half_up_rounding_is_exact(spark):
    df = spark.createDataFrame([(201, 200), (1, 3), (2, 3), (1, 0), (0, 5), (5, None)], "a long, b long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [1.01, 0.33, 0.67, None, 0.0, None]
    pct = [r[0] for r in df.select(half_up_percent(F.col("a"), F.col("b"))).collect()]
    assert pct == [100.5, 33.33, 66.67, None, 0.0, None]


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.date(1995, 1, 11),), (dt.date(1995, 11, 1),), (dt.date(2004, 7, 4),)], "d date")
    rows = df.select(yyyymmdd_key(F.col("d")), *calendar_columns(F.col("d")).values()).collect()
    assert [r[0] for r in rows] == [19950111, 19951101, 20040704]
    assert tuple(rows[2])[1:] == (7, 2004, 4, 1, 3, "Sun", "Sunday", "Jul", "July", 2)


def test_normalized_title(spark):
    from reelake.functions.text import normalized_title

    cases = {
        "Alpha [DVD]": "alpha",
        "ALPHA (Widescreen Edition)": "alpha",
        "Alpha  [VHS]  (Special Edition) ": "alpha",
        "Alpha[VHS]": "alpha",
        "Beta, the Sequel": "beta, the sequel",
        "Gamma (1999)": "gamma (1999)",
        "[DVD]": None,
        None: None,
    }
    for text, want in cases.items():
        assert one(spark, normalized_title("v"), text) == want
