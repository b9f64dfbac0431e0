"""Tests for SQL file parsing and placeholder binding."""

from datetime import date

import pytest

from tests.support.frames import column
from wardledger.sources.sql_files import (
    fill,
    read_query,
    read_statements,
    run_statement,
    sql_scope,
)


def test_semicolons_in_quotes_and_comments_do_not_split_statements(tmp_path):
    script = tmp_path / "script.sql"
    script.write_text(
        "-- it's first; really\nSELECT ';--' /* a; b */;\n\n;SELECT /*+ REPARTITION(2) */ 2 --"
    )
    assert read_statements(script) == ["SELECT ';--'", "SELECT /*+ REPARTITION(2) */ 2"]
    with pytest.raises(ValueError, match="exactly one query"):
        read_query(script)


def test_binds_unquoted_quoted_and_embedded_placeholders(spark):
    statement = "SELECT {day}, '{day}', DATE '{day}', '{day} 23:59:59', '{braces}'"
    day = date(2024, 1, 5)
    assert run_statement(spark, statement, {"day": day}).first() == (
        day,
        day,
        day,
        "2024-01-05 23:59:59",
        "{braces}",
    )


def test_parameter_binding_prevents_sql_injection(spark):
    # Synthetic SQL injection payload.
    payload = "x' OR '1'='1"
    assert column(run_statement(spark, "SELECT '{name}'", {"name": payload})) == [
        payload
    ]


def test_rejects_unknown_placeholder():
    with pytest.raises(ValueError, match="unknown placeholder {site}"):
        fill("SELECT {site}", {"site_id": ":site_id"})


def test_sql_scope_restores_shadowed_views(spark, make):
    with sql_scope(spark, {"numbers": make.values("int", [1])}):
        with sql_scope(spark, {"numbers": make.values("int", [2])}):
            assert column(spark.table("numbers")) == [2]
        assert column(spark.table("numbers")) == [1]
    assert not spark.catalog.tableExists("numbers")
