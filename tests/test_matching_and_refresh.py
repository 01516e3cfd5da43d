"""Catalog links against a plain comparison of all titles, and the full warehouse refresh."""

from __future__ import annotations

import glob
import re

from reelake.plans.jobs import refresh_warehouse
from reelake.plans.lake import  RawTables

# Invented titles: tags, case, typing errors, sequels, accents, short titles and empty forms.
FILMS = [
    ("1", "The Long Road"), ("2", "the  long road"), ("3", "Night Train 2"), ("4", "Night Train 3"), ("5", "Omega"),
    ("6", "(500) Days Away"), ("7", None), ("8", ""), ("9", "Café Society Club"), ("10", "The Long Toad"), (None, "Lost Harbour"),
    ("1", "The Long Road"), ("11", "aaaaaaaa"),
]
SOLD = [
    ("A", "The Long Road [VHS]"), ("B", "The Long Rod (DVD)"), ("C", "Night Train 4"), ("D", "Nigth Train 2"), ("E", "Omegb"),
    ("F", "(500) days away (Widescreen)"), ("G", None), ("H", "  "), ("I", "Cafe Society Club"), ("J", "Night Trains 2"),
    ("K", "Lost Harbour"), ("L", "aaaaaaaaa"), ("A", "Omega"), (None, "Omega"), ("M", "Night Train "), ("N", "[Night Train 3"),
]


def plain(title: str) -> str:
    t = title.lower()
    for i, c in enumerate(t):
        if c in "[(" and t[:i].strip(" "):
            t = t[:i]
            break
    return re.sub(" +", " ", t).strip(" ")


def distance(a: str, b: str) -> int | None:
    if not a or not b:
        return None
    if a == b:
        return 0
    if min(len(a), len(b)) < 8 or re.sub("[^0-9]", "", a) != re.sub("[^0-9]", "", b):
        return None
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return 1 if sum(x != y for x, y in zip(a, b)) == 1 else None
    return 1 if any(long[:i] + long[i + 1 :] == short for i in range(len(long))) else None


def test_refresh_reports_written_tables_and_repeats(spark, sf_odd, scratch):
    raw = RawTables.read(spark, sf_odd)
    first = refresh_warehouse(
        spark, raw, f"{sf_odd}/product_dim_snapshot.parquet", f"{sf_odd}/time_dim_snapshot.parquet", f"{scratch}/one"
    ).collect()
    rows = {r.table_name: r.row_count for r in first}
    assert len(first) == len(rows) == 9
    assert rows["rating"] == rows["rating_amazon"] + rows["rating_netflix"]
    assert rows["dim_tempo"] == 7670
    product, time = (glob.glob(f"{scratch}/one/{d}/v*")[0] for d in ("product_dim", "time_dim"))
    assert refresh_warehouse(spark, raw, product, time, f"{scratch}/two").collect() == first


def test_refresh_of_empty_tables(spark, sf_odd, scratch):
    full = RawTables.read(spark, sf_odd)
    raw = RawTables(full.title_lines.limit(0), full.rating_lines.limit(0), full.review_rows.limit(0))
    report = refresh_warehouse(
        spark, raw, f"{sf_odd}/product_dim_snapshot.parquet", f"{sf_odd}/time_dim_snapshot.parquet", scratch
    ).collect()
    assert len(report) == 9
    assert {r.table_name: r.row_count for r in report}["rating_fact"] == 0
