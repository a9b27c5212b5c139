"""Edge code that needs no running service: statements and routing."""

from __future__ import annotations

import pytest
from kontor import schemas as S
from kontor.operators.relational import conform_by_position
from kontor.sources.jdbc import Database, increment_statement, route_to_shards
from kontor.streaming.common import start_console, table_stream


def test_increment_statement_is_set_based():
    sql = increment_statement("subject_balances", "subject_balances_delta_7",
                              ["company_id", "account_period", "subject_code"],
                              ["current_debit_amount", "current_credit_amount"])
    assert sql.startswith("UPDATE subject_balances SET current_debit_amount = COALESCE(current_debit_amount, 0)")
    assert "FROM subject_balances_delta_7 s WHERE s.company_id = subject_balances.company_id" in sql
    assert sql.count("SELECT s.") == 2
    assert sql.endswith("s.subject_code = subject_balances.subject_code)")


def test_route_to_shards(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "company_id int")
    shards = [Database("jdbc:a", companies=(1, 3)), Database("jdbc:b", companies=(2,)), Database("jdbc:c")]
    got = {db.url: sorted(r.company_id for r in part.collect()) for db, part in route_to_shards(df, shards)}
    assert got == {"jdbc:a": [1, 3], "jdbc:b": [2], "jdbc:c": [1, 2, 3]}


def test_conform_by_position(spark):
    rows = spark.createDataFrame([("1001", 201812, 7)], "a string, b int, c int")
    key = S.MOVEMENT[:3]
    got = conform_by_position(rows, key)
    assert got.columns == S.MOVEMENT_KEY and tuple(got.first()) == (1001, 201812, "7")
    with pytest.raises(ValueError):
        conform_by_position(rows, S.MOVEMENT)


def test_console_sink_prints_batches(spark, sf0001, tmp_path):
    query = start_console(table_stream(spark, sf0001, "known_users"), "append", f"{tmp_path}/checkpoint", rows=1)
    try:
        query.processAllAvailable()
        assert query.lastProgress is None or query.exception() is None
        assert sum(p["numInputRows"] for p in query.recentProgress) == spark.read.parquet(
            f"{sf0001}/known_users.parquet").count()
    finally:
        query.stop()
