"""Tables stored as folders of part files, and messages with unusual JSON."""

from __future__ import annotations

import decimal

import pytest
from conftest import assert_same, duck_for, rows_of
from kontor.plans import ledger, streams

PARTS = [streams.stream_batch_word_count, streams.stream_running_count, streams.stream_page_counts,
         streams.stream_known_users]


@pytest.fixture(scope="module")
def split_dir(spark, odd_dir, tmp_path_factory):
    """The stream tables again, each as a folder of three part files."""
    root = tmp_path_factory.mktemp("tables")
    for name in ("text_lines", "page_views", "known_users"):
        table = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        table.repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("job", PARTS, ids=lambda f: f.__name__)
def test_streams_read_part_files(spark, odd_dir, split_dir, job):
    whole = rows_of(job(spark, odd_dir))
    assert whole and rows_of(job(spark, split_dir)) == whole


def test_known_users_and_statement(spark, odd_dir):
    con = duck_for(odd_dir)
    assert_same(streams.stream_known_users(spark, odd_dir), con, streams.STREAM_KNOWN_USERS_SQL)
    assert_same(ledger.account_statement(spark, odd_dir), con, ledger.ACCOUNT_STATEMENT_SQL)
