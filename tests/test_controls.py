"""Controls and closing entries: equal to plain SQL, and the laws of bookkeeping."""

from __future__ import annotations

import pytest
from conftest import assert_same, duck_for
from kontor.plans import controls as Q
from pyspark.sql import functions as F

PAIRS = [
    (Q.voucher_audit, Q.VOUCHER_AUDIT_SQL),
    (Q.balance_sheet, Q.BALANCE_SHEET_SQL),
    (Q.profit_carry_forward, Q.PROFIT_CARRY_FORWARD_SQL),
    (Q.balance_reconciliation, Q.BALANCE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("query,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    d = request.getfixturevalue(which)
    assert_same(query(spark, d), duck_for(d), sql)


def test_posted_closing_entries_leave_nothing_to_carry(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/journal_lines.parquet")
    subjects = spark.read.parquet(f"{odd_dir}/subjects.parquet")
    needed = ["company_id", "account_period", "subject_code", "voucher_direction", "subject_amount"]
    entries = Q.closing_entries(lines, subjects, Q.AS_OF).select(*needed)
    sides = entries.groupBy("company_id", "account_period").agg(F.sum(Q.by_side(F.col("subject_amount"))).alias("left"))
    assert not entries.isEmpty() and sides.filter("left != 0").isEmpty()
    profit = subjects.filter(F.col("subject_full_name") == "本年利润").select("subject_code").distinct()
    posted = lines.select(*needed).unionByName(entries.filter("subject_code IS NOT NULL"))
    again = Q.closing_entries(posted, subjects, Q.AS_OF).join(profit, "subject_code", "left_anti")
    assert again.filter("subject_code IS NOT NULL").isEmpty()
