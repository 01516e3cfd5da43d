"""Every query with reference SQL returns the same bag of rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from reelake import answers as A
from reelake.plans import lake as L
from reelake.plans import questions as Q
from reelake.plans import warehouse as W
from reelake.plans.sqltext import compose
from tests.conftest import duck_rows, norm_rows

LAKE = (L.LAKE_TABLES_SQL,)
LAKE_Q = (L.LAKE_TABLES_SQL, Q.LAKE_VIEWS_SQL)
ID_Q = (L.LAKE_TABLES_SQL, Q.ID_JOIN_VIEWS_SQL)
STAR = (L.LAKE_TABLES_SQL, W.STAR_TABLES_SQL)
STAR_Q = (L.LAKE_TABLES_SQL, W.STAR_TABLES_SQL, Q.STAR_VIEWS_SQL)


def _star_sql(select: str) -> str:
    return compose(select, L.LAKE_TABLES_SQL, W.STAR_TABLES_SQL)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_upsert_and_fact_match_reference_sql_by_natural_key(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    stored_keys = {r.surrogate_key for r in spark.read.parquet(f"{folder}/product_dim_snapshot.parquet").collect()}
    dim = A.upsert_product_dimension(spark, folder)
    rows = dim.collect()
    keys = [r.surrogate_key for r in rows]
    assert len(keys) == len(set(keys))
    new_keys = [k for k in keys if k not in stored_keys]
    assert not new_keys or min(new_keys) > max(stored_keys)

    _, want_stored = duck_rows(folder, _star_sql("SELECT * FROM product_dim WHERE surrogate_key IN (SELECT surrogate_key FROM product_dim_snapshot)"))
    assert norm_rows([tuple(r) for r in rows if r.surrogate_key in stored_keys]) == norm_rows(want_stored)
    _, want_new = duck_rows(folder, _star_sql(
        "SELECT product_id, year_released, title, company FROM product_dim "
        "WHERE surrogate_key NOT IN (SELECT surrogate_key FROM product_dim_snapshot)"
    ))
    got_new = [(r.product_id, r.year_released, r.title, r.company) for r in rows if r.surrogate_key not in stored_keys]
    assert norm_rows(got_new) == norm_rows(want_new)

    fact = A.load_rating_fact(spark, folder)
    time_dim = A.load_time_dimension(spark, folder)
    natural = (
        fact.join(dim.withColumnRenamed("surrogate_key", "product_surrogate_key"), "product_surrogate_key")
        .join(time_dim.withColumnRenamed("surrogate_key", "time_surrogate_key"), "time_surrogate_key")
        .select("product_id", "company", "calendar_date", "customer_id", "star_rating")
    )
    _, want_fact = duck_rows(folder, _star_sql(
        "SELECT p.product_id, p.company, t.calendar_date, f.customer_id, f.star_rating FROM rating_fact f "
        "JOIN product_dim p ON f.product_surrogate_key = p.surrogate_key "
        "JOIN time_dim t ON f.time_surrogate_key = t.surrogate_key"
    ))
    assert norm_rows(natural.collect()) == norm_rows(want_fact)
