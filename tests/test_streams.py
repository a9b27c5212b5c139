"""Stream jobs: the streamed result equals equivalent SQL over the same rows, and does
not depend on how the stream is cut into micro-batches."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck_for, rows_of
from kontor.plans import streams as Q
from kontor.streaming import archive, common, sessions
from kontor.streaming import words as W
from kontor.streaming.common import folder_stream

PAIRS = [
    (Q.stream_batch_word_count, Q.STREAM_BATCH_WORD_COUNT_SQL),
    (Q.stream_batch_sql, Q.STREAM_BATCH_SQL_SQL),
    (Q.stream_running_count, Q.STREAM_RUNNING_COUNT_SQL),
    (Q.stream_seeded_count, Q.STREAM_SEEDED_COUNT_SQL),
    (Q.stream_blocklist_count, Q.STREAM_BLOCKLIST_COUNT_SQL),
    (Q.stream_grep_count, Q.STREAM_GREP_COUNT_SQL),
    (Q.stream_sessions, Q.STREAM_SESSIONS_SQL),
    (Q.stream_page_counts, Q.STREAM_PAGE_COUNTS_SQL),
    (Q.stream_error_rate, Q.STREAM_ERROR_RATE_SQL),
    (Q.stream_active_users, Q.STREAM_ACTIVE_USERS_SQL),
    (Q.stream_modulo_histogram, Q.STREAM_MODULO_HISTOGRAM_SQL),
    (Q.stream_resume, Q.STREAM_RESUME_SQL),
]


@pytest.mark.parametrize("query,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    d = request.getfixturevalue(which)
    assert_same(query(spark, d), duck_for(d), sql)


@pytest.mark.parametrize("windows_per_block", [4096, 50])
def test_windowed_count_matches_sql(spark, sf0001, monkeypatch, windows_per_block):
    monkeypatch.setattr(common, "WINDOWS_PER_BLOCK", windows_per_block)
    assert_same(Q.stream_windowed_count(spark, sf0001), duck_for(sf0001),
                Q.STREAM_WINDOWED_COUNT_SQL)


def test_approx_users_within_five_percent(spark, odd_dir):
    est = {r.window_start: r.users_estimate for r in Q.approx_active_users(spark, odd_dir).collect()}
    exact = {r.window_start: r.users for r in Q.stream_active_users(spark, odd_dir).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_offset_ranges_laws(spark, odd_dir):
    ranges = Q.stream_offset_ranges(spark, odd_dir).collect()
    con = duck_for(odd_dir)
    bounds = {(t, p): (lo, hi) for t, p, lo, hi in con.execute(
        "SELECT topic, \"partition\", min(\"offset\"), max(\"offset\") FROM voucher_messages GROUP BY 1, 2"
    ).fetchall()}
    by_part = {}
    for r in sorted(ranges, key=lambda r: r.batch_id):
        assert r.from_offset < r.until_offset
        by_part.setdefault((r.topic, r.partition), []).append(r)
    assert by_part.keys() == bounds.keys()
    for key, rs in by_part.items():
        assert rs[0].from_offset == bounds[key][0]
        assert rs[-1].until_offset == bounds[key][1] + 1
        for a, b in zip(rs, rs[1:]):
            assert a.until_offset == b.from_offset


def test_split_stream_equals_single_batch(spark, sf0001):
    """Cut the lines into five files streamed one per batch: same counts, and a
    restart on the same checkpoint adds nothing."""
    src = spark.read.parquet(f"{sf0001}/text_lines.parquet")
    folder = tempfile.mkdtemp(prefix="kontor-split-")
    src.repartition(5).write.mode("overwrite").parquet(f"{folder}/in")
    out, ck = f"{folder}/out", f"{folder}/ck"
    stream = folder_stream(spark, f"{folder}/in", src.schema, max_files_per_trigger=1)
    W.run_interval_word_count(stream, out, ck, 1.0)
    first = rows_of(W.interval_word_count_result(spark, out))
    W.run_interval_word_count(folder_stream(spark, f"{folder}/in", src.schema, max_files_per_trigger=1),
                              out, ck, 1.0)
    assert rows_of(W.interval_word_count_result(spark, out)) == first
    assert len(os.listdir(f"{out}/counts")) >= 5
    assert first == rows_of(Q.stream_batch_word_count(spark, sf0001))


def test_seeded_count_split_batches(spark, sf0001, monkeypatch):
    monkeypatch.setattr(W, "SNAPSHOT_EVERY", 2)
    src = spark.read.parquet(f"{sf0001}/text_lines.parquet")
    folder = tempfile.mkdtemp(prefix="kontor-seeded-")
    src.repartition(4).write.mode("overwrite").parquet(f"{folder}/in")
    out, ck = f"{folder}/out", f"{folder}/ck"
    W.run_seeded_count(folder_stream(spark, f"{folder}/in", src.schema, max_files_per_trigger=1),
                       out, ck, Q.SEEDED_WORDS)
    assert_same(W.seeded_count_result(spark, out), duck_for(sf0001), Q.STREAM_SEEDED_COUNT_SQL)


def _stream_parts(spark, lines, order, folder):
    """Add one file of lines at a time and run the session job anew on each."""
    for at, part in enumerate(order):
        lines.filter(part).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        sessions.run_sessions(folder_stream(spark, f"{folder}/in", lines.schema), f"{folder}/out",
                              f"{folder}/checkpoint", 10.0, late_s=1.0)
        yield at


@pytest.mark.parametrize("backwards", [False, True])
def test_sessions_survive_restarts_and_late_lines(spark, sf0001, tmp_path, backwards):
    """Lines in five stretches of time, in order and in reverse, when all but the first are late."""
    lines = spark.read.parquet(f"{sf0001}/text_lines.parquet").select("arrived_at", "line")
    seconds = F.unix_seconds("arrived_at")
    low, high = lines.agg(F.min(seconds), F.max(seconds)).first()
    stretch = F.floor((seconds - low) * 5 / (high - low + 1))
    order = [stretch == i for i in range(5)]
    for _ in _stream_parts(spark, lines, order[::-1] if backwards else order, tmp_path):
        pass
    assert_same(sessions.sessions_result(spark, str(tmp_path / "out")), duck_for(sf0001), Q.STREAM_SESSIONS_SQL)


def test_session_updates_read_open_sessions_only(spark, tmp_path):
    """A session grows over two batches, expires, and is joined to its neighbour by a late event."""
    times = [(0, 1, "a b"), (1, 8, "a"), (2, 100, "c"), (3, 28, "a"), (4, 18, "a")]
    lines = spark.createDataFrame(times, "at int, s int, line string").select(
        "at", F.timestamp_seconds("s").alias("arrived_at"), "line")
    seen = []
    for at in _stream_parts(spark, lines, [F.col("at") == i for i in range(5)], tmp_path):
        updates = sessions.session_updates(spark, str(tmp_path / "out")).filter(F.col("batch_id") == at)
        seen.append({(r.session_id, r.duration_ms, r.num_events, r.expired) for r in updates.collect()})
    assert seen == [{("a", 0, 1, False), ("b", 0, 1, False)}, {("a", 7000, 2, False)}, {("c", 0, 1, False)},
                    {("a", 0, 1, True)}, {("a", 27000, 4, True)}]
    unsettled = sessions.unsettled_sessions(spark, str(tmp_path / "out"), 4)
    assert [r.session_id for r in unsettled.collect()] == ["c"]


def test_blocklist_and_total_survive_a_restart(spark, sf0001, tmp_path):
    """The second run is given another list and still drops the words of the first one."""
    src = spark.read.parquet(f"{sf0001}/text_lines.parquet")
    halves = src.randomSplit([0.5, 0.5], seed=1)
    dropped = [half.select(F.explode(F.split("line", " ")).alias("w")).filter(F.col("w").isin(Q.BLOCKED_WORDS)).count()
               for half in halves]
    for at, blocked in enumerate((Q.BLOCKED_WORDS, ["the"])):
        halves[at].coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        W.run_interval_word_count(folder_stream(spark, f"{tmp_path}/in", src.schema), f"{tmp_path}/out",
                                  f"{tmp_path}/checkpoint", blocked=blocked)
        assert W.dropped_total(spark, f"{tmp_path}/out") == sum(dropped[:at + 1])
    assert_same(W.interval_word_count_result(spark, f"{tmp_path}/out"), duck_for(sf0001), Q.STREAM_BLOCKLIST_COUNT_SQL)


def test_archive_goes_on_without_a_checkpoint(spark, odd_dir, tmp_path):
    """Three parts of the topic; a run stops between writing rows and offsets, and copies of
    messages come again."""
    topic = spark.read.parquet(f"{odd_dir}/voucher_messages.parquet")
    ends = topic.approxQuantile("offset", [0.3, 0.6, 1.0], 0)
    folder = f"{tmp_path}/archive"
    assert archive.starting_offsets(spark, folder) == "earliest"
    for at, end in enumerate(ends):
        topic.filter(F.col("offset") <= end).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = folder_stream(spark, f"{tmp_path}/in", topic.schema, max_files_per_trigger=1)
        archive.archive_messages(stream, folder, f"{tmp_path}/checkpoint-{at}")
        stored = archive.archived_messages(spark, folder)
        reached = rows_of(stored)
        last = max(int(f.split("=")[1]) for f in os.listdir(f"{folder}/rows") if "=" in f)
        # An unfinished part: rows without offsets.
        topic.limit(5).select(*stored.columns).write.parquet(f"{folder}/rows/part={last + 1}")
        assert rows_of(archive.archived_messages(spark, folder)) == reached
    con = duck_for(odd_dir)
    assert_same(archive.archived_messages(spark, folder), con, Q.STREAM_RESUME_SQL)
    archive.archive_messages(folder_stream(spark, f"{tmp_path}/in", topic.schema), folder, f"{tmp_path}/again")
    assert_same(archive.archived_messages(spark, folder), con, Q.STREAM_RESUME_SQL)
    want = con.execute('SELECT topic, "partition", max("offset") + 1 FROM voucher_messages GROUP BY ALL').fetchall()
    assert {(t, int(p), n) for t, ps in json.loads(archive.starting_offsets(spark, folder)).items()
            for p, n in ps.items()} == set(want)
