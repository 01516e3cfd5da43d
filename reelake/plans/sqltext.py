"""Assembling reference SQL (DuckDB dialect) from named common table expressions.

The constants named `*_SQL` beside each plan state, in plain SQL over the raw tables, what the
plan computes. Tests run them in DuckDB and compare with the Spark result.
"""

from __future__ import annotations

# Blank, tab, carriage return and line feed, the characters stripped around raw text.
BLANK_CHARS_SQL = "chr(32) || chr(9) || chr(13) || chr(10)"


def compose(query: str, *cte_blocks: str) -> str:
    """`WITH <cte blocks>, <query's own CTEs> <query's select>` as one statement."""
    ctes = [b.strip().rstrip(",") for b in cte_blocks if b.strip()]
    body = query.strip()
    if body[:5].upper() == "WITH ":
        head, _, rest = body[5:].partition("\n-- body\n")
        ctes.append(head.strip().rstrip(","))
        body = rest
    sql = ("WITH " + ",\n".join(ctes) + "\n" + body) if ctes else body
    return sql.replace("{B}", BLANK_CHARS_SQL)
