"""Plan shape: scans prune columns and push filters; aggregates combine map-side."""

from __future__ import annotations
from kontor.plans import controls as C
from kontor.plans import ledger as PL
from kontor.plans import relational as R
from kontor.streaming.common import sliding_sums


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def _above(df, operator: str) -> str:
    """The steps that run on the output of the plan's topmost ``operator``."""
    above, found, _ = _plan(df).partition(operator)
    assert found
    return above


def test_close_scan_is_pruned_and_filtered(spark, sf0001):
    plan = _plan(PL.monthly_balances_lazy(spark, sf0001))
    journal_scans = [line for line in plan.splitlines()
                     if "FileScan parquet" in line and "journal_lines" in line]
    assert journal_scans
    for line in journal_scans:
        assert "voucher_abstract" not in line and "sale_unit_name" not in line
    assert any("account_period" in line and "PushedFilters" in line for line in journal_scans)


def test_close_aggregates_partially_before_the_shuffle(spark, sf0001):
    plan = _plan(PL.monthly_balances_lazy(spark, sf0001))
    assert "partial_sum" in plan


def test_word_count_combines_map_side(spark, sf0001):
    assert "partial_count" in _plan(R.word_count(spark, sf0001))


def test_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(R.filter_rows(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(account_period,201807)" in scan
    assert "IsNotNull(qty)" in scan


def test_close_sums_before_it_adds_the_months_without_movements(spark, sf0001):
    assert "Window" not in _above(PL.monthly_balances_lazy(spark, sf0001), "Generate explode(sequence")


def test_sliding_sums_do_not_sort_the_windows(spark):
    panes = spark.sql("SELECT 'a' AS word, timestamp'2020-01-01' AS pane, 1L AS count")
    assert "Window [" not in _above(sliding_sums(panes, ["word"], "pane", ["count"], 600.0, 2.0), "Generate")


def test_balance_sheet_sums_before_it_adds_the_months_without_lines(spark, sf0001):
    above = _above(C.balance_sheet(spark, sf0001), "Generate")
    assert "Window" not in above and "Aggregate" not in above


def test_reconciliation_reads_only_what_it_compares(spark, sf0001):
    scans = [line for line in _plan(C.balance_reconciliation(spark, sf0001)).splitlines()
             if "FileScan parquet" in line and "subject_balances" in line]
    assert scans and not any("subject_full_name" in line for line in scans)
