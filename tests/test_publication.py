"""The journal against the voucher topic: equal to a plain count of lines, and its laws."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from conftest import rows_of
from kontor.plans import publication as Q
from pyspark.sql import functions as F


def _same_line(row, company, period):
    return (row["voucher_items_id"], row[company], row[period], row["subject_code"], row["subject_full_name"],
            row["lending_direction"], row["subject_amount"] or 0, row["qty"] or 0)


def _topic(vouchers, first_offset=0):
    return vouchers.select(F.lit("vouchers").alias("topic"), F.lit(0).alias("partition"),
                           (F.col("voucher_id") + first_offset).alias("offset"), "value")


def test_without_messages_or_journal(spark, odd_dir):
    lines, messages = (spark.read.parquet(f"{odd_dir}/{n}.parquet") for n in ("journal_lines", "voucher_messages"))
    missing = Q.reconcile_vouchers(lines, messages.limit(0))
    assert missing.select("finding").distinct().collect() == [("missing",)]
    assert missing.count() == lines.select("voucher_id").distinct().count()
    assert rows_of(Q.reconcile_vouchers(lines.limit(0), messages).select("finding").distinct()) == [("unknown",)]
