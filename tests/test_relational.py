"""Relational jobs compared with their equivalent SQL on the sample and odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck_for, rows_of
from kontor.plans import relational as Q

PAIRS = [
    (Q.project, Q.PROJECT_SQL),
    (Q.filter_rows, Q.FILTER_ROWS_SQL),
    (Q.rename_columns, Q.RENAME_COLUMNS_SQL),
    (Q.camelize_columns, Q.CAMELIZE_COLUMNS_SQL),
    (Q.conform_schema, Q.CONFORM_SCHEMA_SQL),
    (Q.sql_views, Q.SQL_VIEWS_SQL),
    (Q.format_rows, Q.FORMAT_ROWS_SQL),
    (Q.route_by_key, Q.ROUTE_BY_KEY_SQL),
    (Q.join_using, Q.JOIN_USING_SQL),
    (Q.join_left, Q.JOIN_LEFT_SQL),
    (Q.join_on_condition, Q.JOIN_ON_CONDITION_SQL),
    (Q.join_aliased, Q.JOIN_ALIASED_SQL),
    (Q.count_rows, Q.COUNT_ROWS_SQL),
    (Q.group_measures, Q.GROUP_MEASURES_SQL),
    (Q.group_fold, Q.GROUP_FOLD_SQL),
    (Q.distinct_keys, Q.DISTINCT_KEYS_SQL),
    (Q.duplicate_keys, Q.DUPLICATE_KEYS_SQL),
    (Q.string_agg, Q.STRING_AGG_SQL),
    (Q.udaf_average, Q.UDAF_AVERAGE_SQL),
    (Q.typed_average, Q.TYPED_AVERAGE_SQL),
    (Q.limit_rows, Q.LIMIT_ROWS_SQL),
    (Q.union_all, Q.UNION_ALL_SQL),
    (Q.union_distinct, Q.UNION_DISTINCT_SQL),
    (Q.period_diff, Q.PERIOD_DIFF_SQL),
    (Q.access_log_stats, Q.ACCESS_LOG_STATS_SQL),
    (Q.word_count, Q.WORD_COUNT_SQL),
]


@pytest.mark.parametrize("query,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    d = request.getfixturevalue(which)
    assert_same(query(spark, d), duck_for(d), sql)


def test_sort_rows_keeps_order(spark, sf001):
    got = [tuple(r) for r in Q.sort_rows(spark, sf001).collect()]
    want = duck_for(sf001).execute(Q.SORT_ROWS_SQL).fetchall()
    assert got == [tuple(r) for r in want]


def test_limit_rows_order(spark, odd_dir):
    got = [tuple(r) for r in Q.limit_rows(spark, odd_dir).collect()]
    want = duck_for(odd_dir).execute(Q.LIMIT_ROWS_SQL).fetchall()
    assert got == [tuple(r) for r in want]


def test_camelize_names(spark, sf001):
    df = Q.camelize_columns(spark, sf001)
    assert df.columns[:3] == ["sequenceId", "companyId", "accountPeriod"]
    assert "currentDebitNocarryAmount" in df.columns


def test_sample_is_exact_and_stable(spark, sf001):
    a = Q.sample_rows(spark, sf001)
    ids = sorted(r.point_id for r in a.collect())
    total = duck_for(sf001).execute("SELECT count(*) FROM point_lines").fetchall()[0][0]
    assert len(ids) == min(1000, total) == len(set(ids))
    again = spark.read.parquet(f"{sf001}/point_lines.parquet").repartition(7)
    from kontor.operators.relational import seeded_sample
    assert sorted(r.point_id for r in seeded_sample(again, 1000, 42, ["point_id"]).collect()) == ids


def test_approx_distinct_within_bound(spark, odd_dir):
    est = dict(rows_of(Q.approx_distinct_keys(spark, odd_dir)))
    exact = dict(duck_for(odd_dir).execute(
        "SELECT account_period, count(DISTINCT voucher_id) FROM journal_lines GROUP BY 1").fetchall())
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_route_same_company_same_bucket(spark, odd_dir):
    rows = Q.route_by_key(spark, odd_dir).collect()
    seen = {}
    for r in rows:
        assert 0 <= r.bucket < 6
        assert seen.setdefault(r.company_id, r.bucket) == r.bucket
