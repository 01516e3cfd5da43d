"""Statement text for set-based updates: identifiers quoted, values never inlined."""

from __future__ import annotations

from reelake.sources.jdbc import quote, update_sql


def test_merge_statement():
    sql = update_sql("product_dim", "product_dim_staging", ["product_id", "company"], ["title", "year_released"])
    assert sql == (
        'MERGE INTO "product_dim" t USING "product_dim_staging" s ON t."product_id" IS NOT DISTINCT FROM s."product_id" '
        'AND t."company" IS NOT DISTINCT FROM s."company" WHEN MATCHED THEN UPDATE SET "title" = s."title", '
        '"year_released" = s."year_released"'
    )


def test_mysql_takes_a_joined_update():
    sql = update_sql("product_dim", "staging", ["product_id", "company"], ["title"], dialect="mysql")
    assert sql == (
        "UPDATE `product_dim` t JOIN `staging` s ON t.`product_id` <=> s.`product_id` "
        "AND t.`company` <=> s.`company` SET t.`title` = s.`title`"
    )


def test_quote_doubles_embedded_quotes():
    assert quote('we"ird') == '"we""ird"'
    assert quote("x", "`") == "`x`"
