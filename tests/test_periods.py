"""Period helpers and ledger properties of the batch close."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from kontor.functions import periods as P
from kontor.plans import ledger as PL


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first().v


def test_period_range_edges(spark):
    assert _one(spark, P.period_range(F.lit(201805), F.lit(201805), True)) == [201805]
    assert _one(spark, P.period_range(F.lit(201805), F.lit(201805), False)) == []
    assert _one(spark, P.period_range(F.lit(201811), F.lit(201902), True)) == [201811, 201812, 201901, 201902]
    assert _one(spark, P.period_range(F.lit(201903), F.lit(201901), True)) == []


def test_head_and_tail_gaps(spark):
    # Movement 201808, first stored 201810: the head adds 201808-201809.
    assert _one(spark, P.period_range(F.lit(201808), F.lit(201810), False)) == [201808, 201809]
    # Nothing stored, as_of 201811: 201808-201811.
    assert _one(spark, P.period_range(F.lit(201808), F.lit(201811), True)) == [201808, 201809, 201810, 201811]
    # Last stored 201810, as_of 201811: the tail adds 201811 only.
    assert _one(spark, P.period_range(P.next_period(F.lit(201810)), F.lit(201811), True)) == [201811]


def test_shift_and_diff(spark):
    assert _one(spark, P.period_shift(F.lit(201801), -1)) == 201712
    assert _one(spark, P.period_shift(F.lit(201812), 1)) == 201901
    assert _one(spark, P.period_shift(F.lit(201806), 25)) == 202007
    assert _one(spark, P.period_diff(F.lit(201901), F.lit(dt.date(2018, 12, 31)))) == 1
    assert _one(spark, P.period_diff(F.lit(201801), F.lit(dt.date(2019, 3, 1)))) == -14


def test_period_to_date(spark):
    assert _one(spark, P.period_to_date(F.lit(2018))) == dt.date(2018, 1, 1)
    assert _one(spark, P.period_to_date(F.lit(201809))) == dt.date(2018, 9, 1)
    assert _one(spark, P.period_to_date(F.lit(20180930))) == dt.date(2018, 9, 30)
    assert _one(spark, P.period_to_date(F.lit(20180931))) is None
    assert _one(spark, P.period_to_date(F.lit(201813))) is None
    assert _one(spark, P.period_to_date(F.lit(12345))) is None


def test_epoch_ms_in_shanghai(spark):
    # 1517328000000 ms is 2018-01-31 00:00 in Asia/Shanghai (30 January in UTC).
    assert _one(spark, P.epoch_ms_to_date(F.lit(1517328000000), "Asia/Shanghai")) == dt.date(2018, 1, 31)
    assert _one(spark, P.date_to_epoch_ms(F.lit(dt.date(2018, 1, 31)), "Asia/Shanghai")) == 1517328000000


def test_close_properties(spark, odd_dir):
    b = PL.monthly_balances(spark, odd_dir)
    key = ["company_id", "subject_code"]
    assert b.count() == b.select("company_id", "account_period", "subject_code").distinct().count()
    w = Window.partitionBy(*key).orderBy("account_period")
    prev = b.withColumn("pe_d", F.lag("ending_debit_amount").over(w)) \
        .withColumn("pe_c", F.lag("ending_credit_amount").over(w)) \
        .withColumn("pe_q", F.lag("ending_qty").over(w)) \
        .withColumn("pp", F.lag("account_period").over(w))
    bad = prev.filter(F.col("pp").isNotNull() & (
        (F.col("pe_d") != F.col("initial_debit_amount")) | (F.col("pe_c") != F.col("initial_credit_amount"))
        | (F.col("pe_q") != F.col("initial_qty")) | (P.next_period("pp") != F.col("account_period"))))
    assert bad.count() == 0
    last = b.groupBy(*key).agg(F.max("account_period").alias("m"))
    assert last.filter(F.col("m") != 201812).count() == 0


def test_parse_vectors(spark):
    from kontor.functions.parsing import parse_vectors
    df = spark.createDataFrame([("1 2 3",), (" 4  5\t6 ",), ("7 8",), ("x 1 2",)], "line string")
    got = [r.features for r in parse_vectors(df, width=3).collect()]
    assert got == [[1.0, 2.0, 3.0], [4.0, 5.0, 6.0]]
    lab = parse_vectors(df, width=2, labelled=True).collect()
    assert [(r.label, r.features) for r in lab] == [(1.0, [2.0, 3.0]), (4.0, [5.0, 6.0])]
