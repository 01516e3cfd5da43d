"""Text cleaning used by the readers and the conforming jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around raw lines and fields: blank, tab, carriage return, line feed.
BLANKS = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove surrounding blanks, tabs, CR and LF (plain `trim` keeps tabs)."""
    return F.btrim(_col(c), F.lit(BLANKS))


def _cast_if(c: Column | str, pattern: str, kind: str) -> Column:
    """The text as `kind` when it fits `pattern` between blanks, which the cast ignores; else NULL."""
    return F.when(_col(c).rlike(f"^[{BLANKS}]*{pattern}[{BLANKS}]*$"), _col(c).try_cast(kind))


def digits_to_long(c: Column | str) -> Column:
    """The stripped text as BIGINT when it is one or more ASCII digits, else NULL."""
    return _cast_if(c, "[0-9]+", "bigint")


def digits_to_int(c: Column | str) -> Column:
    """The stripped text as INT when it is one or more ASCII digits, else NULL."""
    return _cast_if(c, "[0-9]+", "int")


def iso_date(c: Column | str) -> Column:
    """The text as a DATE when it is a real `yyyy-MM-dd` calendar date, else NULL.

    The pattern check comes first because the date parser alone accepts forms such as a bare
    year; the cast then turns impossible days such as 2005-02-30 into NULL.
    """
    return _cast_if(c, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def clean_title(c: Column | str) -> Column:
    """Drop everything from the first blank followed by '[' (a format tag such as ' [VHS]').

    'Title[VHS]' has no blank before the bracket and stays as it is; NULL stays NULL.
    """
    return F.regexp_replace(_col(c), r"(?s) \[.*$", "")


def normalized_title(c: Column | str) -> Column:
    """A title for loose matching across providers: lower case, without bracketed format tags
    ('[DVD]') or parenthesised edition notes ('(Widescreen Edition)'), blanks collapsed.

    Empty results become NULL.
    """
    t = F.lower(_col(c))
    t = F.regexp_replace(t, r"\[[^\]]*\]", " ")
    t = F.regexp_replace(t, r"\([^)]*edition[^)]*\)", " ")
    t = F.btrim(F.regexp_replace(t, "[ \t]+", " "), F.lit(" "))
    return F.when(t != "", t)


def words_of(*texts: Column | str) -> Column:
    """The words of one or more texts as an array: runs of letters and combining marks in lower case.

    Line breaks in markup count as blanks; NULL texts have no words.
    """
    joined = F.concat_ws("\n", *map(_col, texts))
    found = F.regexp_extract_all(F.replace(joined, F.lit("<br />"), F.lit(" ")), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    return F.transform(found, F.lower)
