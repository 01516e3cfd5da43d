"""Readers of raw files: numbered text lines, catalog CSV, review TSV."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelake.sources.blocks import delivery_folder
from reelake.sources.catalog import catalog_rejects, parse_catalog
from reelake.sources.lines import read_text_lines
from reelake.sources.reviews import read_review_files
from reelake.schemas import REVIEW_COLUMNS
from tests.builders import line_table


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


def test_text_lines_round_trip_across_many_splits(spark, scratch):
    files = {
        "combined_data_1.txt": ["1:", "5,3,2005-01-01\r", "", "Çenzor, naïve"] + [f"{i},4,2005-01-02" for i in range(300)],
        "combined_data_2.txt": ["9,1,2004-01-01", "2:", "  "],
    }
    for name, lines in files.items():
        _write(scratch, name, lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = sorted(tuple(r)[:3] for r in read_text_lines(spark, scratch).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    expected = sorted((n, i + 1, line) for n, lines in files.items() for i, line in enumerate(lines))
    assert got == expected


def test_text_lines_select_files_by_fragment_and_fail_on_no_match(spark, scratch):
    _write(scratch, "keep_1.txt", ["a"])
    _write(scratch, "drop_1.txt", ["b"])
    assert [r.file_name for r in read_text_lines(spark, scratch, ["keep"]).collect()] == ["keep_1.txt"]
    with pytest.raises(Exception):
        read_text_lines(spark, os.path.join(scratch, "missing_*.txt"))
    assert read_text_lines(spark, os.path.join(scratch, "missing_*.txt"), allow_empty=True).count() == 0
    with pytest.raises(FileNotFoundError):
        read_text_lines(spark, scratch, ["absent_fragment"])
    assert read_text_lines(spark, scratch, ["absent_fragment"], allow_empty=True).count() == 0


def test_catalog_title_keeps_commas_and_junk_years_become_null(spark):
    # Made-up catalog lines, some deliberately malformed.
    lines = ["1,2003,Beta, the Sequel", " 2 , 19x7 ,Gamma\r", "3,,Delta", "", "4,2001", "5,NULL,", "5,NULL,"]
    df = line_table(spark, {"movie_titles.csv": lines})
    got = sorted(tuple(r) for r in parse_catalog(df).collect())
    assert got == [("1", 2003, "Beta, the Sequel"), ("2", None, "Gamma"), ("3", None, "Delta"), ("5", None, ""), ("5", None, "")]
    assert [tuple(r) for r in catalog_rejects(df).collect()] == [("movie_titles.csv", 5, "4,2001", "field_count")]


def test_review_files_keep_unclosed_quotes_and_skip_other_categories(spark, scratch):
    header = "\t".join(REVIEW_COLUMNS)
    # Made-up reviews; the first title opens a quote it never closes.
    row1 = ["US", "20", "R1", "A1", "111", '"Alpha [DVD]', "Video DVD", "5", "0", "1", "N", "Y", "ok", "fine<br />", "2015-08-31"]
    row2 = ["US", "21", "R2", "A2", "222", "Beta", "Video DVD", "x", "0", "0", "N", "N", "", "", "2013"]
    _write(scratch, "amazon_reviews_us_Video_DVD_v1_00_000.tsv", [header, "\t".join(row1), "\t".join(row2)])
    _write(scratch, "amazon_reviews_us_Books_v1_00_000.tsv", [header, "\t".join(row1)])
    df = read_review_files(spark, scratch)
    got = sorted(tuple(r) for r in df.collect())
    assert got == sorted([tuple(row1), tuple(row2)])
    assert df.columns == REVIEW_COLUMNS


def test_review_files_no_match(spark, scratch):
    with pytest.raises(Exception):
        read_review_files(spark, os.path.join(scratch, "nothing_*.tsv"))
    assert read_review_files(spark, os.path.join(scratch, "nothing_*.tsv"), allow_empty=True).count() == 0


def _catalog_brute_force(lines):
    """Line-by-line reading of catalog CSV lines: the behaviour the parser must match."""
    rows, rejects = [], []
    for no, raw in enumerate(lines, start=1):
        s = raw.strip(" \t\r\n")
        if not s:
            continue
        if s.count(",") < 2:
            rejects.append(("c.csv", no, raw, "field_count"))
            continue
        pid, year, title = s.split(",", 2)
        year = year.strip(" \t\r\n")
        ok = year != "" and all("0" <= ch <= "9" for ch in year) and int(year) < 2**31
        rows.append((pid.strip(" \t\r\n"), int(year) if ok else None, title))
    return sorted(rows, key=str), sorted(rejects)


_catalog_line = st.one_of(
    st.tuples(st.integers(0, 999), st.sampled_from(["2003", "NULL", "19x7", "", " 1999 "]), st.text(" ,abcÇ[]", max_size=12)).map(
        lambda t: f"{t[0]},{t[1]},{t[2]}"
    ),
    st.sampled_from(["", " ", "7,2001", "8", "\t9 ,2000,Title\r", ",,"]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(_catalog_line, max_size=20))
def test_property_catalog_matches_line_by_line_reading(spark, lines):
    df = line_table(spark, {"c.csv": lines})
    got = sorted((tuple(r) for r in parse_catalog(df).collect()), key=str)
    rej = sorted(tuple(r) for r in catalog_rejects(df).collect())
    assert (got, rej) == _catalog_brute_force(lines)


def test_delivery_folder_is_cut_without_a_pattern_search(spark):
    path = F.lit("file:///in/week%201+2/ratings.txt")
    assert spark.range(1).select(delivery_folder(path)).first()[0] == "week 1+2"
    assert "regexp" not in str(delivery_folder(F.col("path")))
