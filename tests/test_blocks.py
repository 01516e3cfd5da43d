"""Block rating parsing: headers never cross files, results never depend on chunking."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelake.sources.blocks import block_ratings, block_rejects, parsed_lines, tag_block_lines
from tests.builders import line_table

BLANKS = " \t\r\n"


def brute_force(files: dict[str, list[str]]):
    """Line-by-line reading of each file in order: the behaviour the parser must match."""
    ratings, rejects = [], []
    for name, lines in files.items():
        current = None
        for no, raw in enumerate(lines, start=1):
            s = raw.strip(BLANKS)
            if not s:
                continue
            if ":" in s:
                current = s.split(":", 1)[0].strip(BLANKS)
                continue
            fields = s.split(",")
            if current is None:
                rejects.append((name, no, raw, "orphan"))
            elif len(fields) != 3:
                rejects.append((name, no, raw, "field_count"))
            else:
                ratings.append((current, *[f.strip(BLANKS) for f in fields]))
    return sorted(ratings), sorted(rejects)


def parse(spark, files, chunk):
    tagged = tag_block_lines(line_table(spark, files), chunk)
    return (
        sorted(tuple(r) for r in block_ratings(tagged).collect()),
        sorted(tuple(r) for r in block_rejects(tagged).collect()),
    )


# Made-up block files: an orphan line at the top of the second file, padded fields, a blank
# line, lines with two and four fields, a header with a carriage return.
FILES = {
    "combined_data_1.txt": ["7:", "1,3,2005-01-01", " 2 ,\t4, 2005-01-02\r", "", "3,5", "8:\r", "4,1,2005-01-03,x"]
    + [f"{100 + i},{i % 5 + 1},2005-02-{i % 28 + 1:02d}" for i in range(40)],
    "combined_data_2.txt": ["9,9,2005-03-03", "10,2,2005-03-04", "9 :", "11,3,2005-03-05"],
}


def test_matches_line_by_line_reading_at_every_chunk_size(spark):
    expected = brute_force(FILES)
    for chunk in (1, 2, 3, 7, 1 << 20):
        assert parse(spark, FILES, chunk) == expected


def test_a_block_of_many_chunks_matches_line_by_line_reading(spark):
    long_block = {"f.txt": ["42:"] + [f"{i},4,2005-01-01" for i in range(9000)] + ["43:", "1,1,2005-01-01"]}
    assert parse(spark, long_block, 1000) == brute_force(long_block)


def test_orphans_of_a_later_file_are_not_given_an_earlier_header(spark):
    _, rejects = parse(spark, FILES, 3)
    orphans = [(f, n) for f, n, _, reason in rejects if reason == "orphan"]
    assert orphans == [("combined_data_2.txt", 1), ("combined_data_2.txt", 2)]


def test_long_block_keeps_its_header_across_many_chunks(spark):
    files = {"f.txt": ["42:"] + [f"{i},4,2005-01-01" for i in range(1500)]}
    ratings, rejects = parse(spark, files, 16)
    assert len(ratings) == 1500 and {r[0] for r in ratings} == {"42"} and rejects == []


line = st.one_of(
    st.integers(1, 30).map(lambda i: f"{i}:"),
    st.tuples(st.integers(1, 99), st.integers(0, 6)).map(lambda t: f"{t[0]},{t[1]},2005-01-0{t[1] % 9 + 1}"),
    st.sampled_from(["", "  ", "1,2", "1,2,3,4", " 5 :\r", "\t7,3,2004-12-31 "]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=st.dictionaries(st.sampled_from(["a.txt", "b.txt", "c.txt"]), st.lists(line, max_size=25), min_size=1), chunk=st.integers(1, 9))
def test_property_any_files_any_chunking(spark, files, chunk):
    expected = brute_force(files)
    assert parse(spark, files, chunk) == expected
    assert parse(spark, files, chunk) == expected


def test_lines_stay_spread_over_the_tasks(spark):
    lines = line_table(spark, {"a.txt": ["1:"] + [f"{i},3,2005-01-01" for i in range(4_000)]})
    tagged = tag_block_lines(lines, chunk_lines=50)
    parts = tagged.groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) > 4 and max(r["count"] for r in parts) < 2_000


def test_lines_find_their_header_without_being_sorted(spark):
    plan = tag_block_lines(line_table(spark, FILES))._jdf.queryExecution().executedPlan().toString()
    joins = [step for step in plan.splitlines() if "Join" in step and "_chunk" in step]
    assert len(joins) == 1 and "ShuffledHashJoin" in joins[0]


def test_parsed_lines_keep_the_text_of_rejected_lines_alone(spark):
    lines = line_table(spark, {"a.txt": ["7,1,2005-01-01", "1:", " 8 ,3,2005-01-02", "9,3"]})
    found = {tuple(r) for r in parsed_lines(tag_block_lines(lines)).collect()}
    assert found == {
        (None, None, None, None, "a.txt", 1, "7,1,2005-01-01", "orphan"),
        ("1", "8", "3", "2005-01-02", None, None, None, None),
        ("1", None, None, None, "a.txt", 4, "9,3", "field_count"),
    }
