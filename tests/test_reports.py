"""Profit statement, balance audit and trial balance: against SQL, and their laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from kontor import schemas as S
from kontor.operators import aggregates as A
from kontor.plans import ledger as PL


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


# The companies, accounts and vouchers below are made up for the test.
def _books(spark, credit):
    def line(i, code, side, amount):
        return (i, 1, 1, 201811, dt.date(2018, 11, 5), "sale", None, code, code, "RMB", Decimal(1),
                Decimal(amount), Decimal(amount), side, 1, "kg", None, Decimal(0), 1)

    lines = spark.createDataFrame([line(1, "1001", 1, 50), line(2, "6001", 2, credit)], S.JOURNAL_LINE)
    chart = spark.createDataFrame(
        [(i, 1, code, code, code, 1, side, Decimal(opening), Decimal(0), "0", None)
         for i, (code, side, opening) in enumerate([("1001", 1, 70), ("3001", 2, 70), ("6001", 2, 0)])], S.CHART)
    return lines, chart


@pytest.mark.parametrize("credit, difference", [(50, 0), (45, 5)])
def test_trial_balance_shows_one_sided_vouchers(spark, credit, difference):
    rows = PL.trial_totals(*_books(spark, credit), 201812).collect()
    assert sorted(r.account_period for r in rows) == [201811, 201812]
    assert {(r.accounts, r.ending_debit, r.difference) for r in rows} == {(3, 120, difference)}


def test_close_without_accepted_movements_is_empty(spark, tmp_path):
    lines, chart = _books(spark, 50)
    result = PL.close_ledger(spark, lines, chart, 201801, str(tmp_path / "balances"), str(tmp_path / "rejects"))
    assert PL.read_balances(spark, result.balances_path).collect() == []
    assert spark.read.parquet(result.rejects_path).count() == 2


def test_average_takes_values_alone_or_counted(spark):
    name = A.register_average_long(spark)
    big = 2**62 + 2
    spark.createDataFrame([("a", big, 3), ("a", big, 1), ("a", None, 9), ("b", None, 1), ("c", 1, 3), ("c", 5, 1)],
                          "k string, x long, n long").createOrReplaceTempView("averaged")
    rows = spark.sql(f"SELECT k, {name}(x) AS plain, {name}(x, n) AS counted FROM averaged GROUP BY k").collect()
    spark.catalog.dropTempView("averaged")
    assert {r.k: (r.plain, r.counted) for r in rows} == {
        "a": (float(big), float(big)), "b": (None, None), "c": (3.0, 2.0)}
