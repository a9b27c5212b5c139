"""Stream jobs over a folder of tables: each streams its table from the folder, runs
until everything available is processed, and returns the merged final table.

Outputs and checkpoints live under a fresh folder below the session's checkpoint
root; running a job again with the same folder resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.session import read_table, work_dir
from kontor.streaming import clicks as C
from kontor.streaming import offsets as O
from kontor.streaming import sessions as SS
from kontor.streaming import words as W
from kontor.streaming.archive import archive_messages, archived_messages
from kontor.streaming.common import table_stream

BLOCKED_WORDS = ["a", "b", "c"]
SEEDED_WORDS = {"hello": 1, "world": 1}
GREP_NEEDLE = "the"


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = work_dir(spark, name)
    return f"{root}/data", f"{root}/checkpoint"


# ------------------------------------------------------------------ text streams

def stream_batch_word_count(spark: SparkSession, d: str) -> DataFrame:
    """Word counts per one-second interval of arrival, streamed from the folder."""
    out, ck = _dirs(spark, "stream_batch_word_count")
    W.run_interval_word_count(table_stream(spark, d, "text_lines"), out, ck, 1.0)
    return W.interval_word_count_result(spark, out)


def stream_batch_sql(spark: SparkSession, d: str) -> DataFrame:
    """Word totals per two-second interval by SQL text over a per-batch view."""
    out, ck = _dirs(spark, "stream_batch_sql")
    W.run_batch_sql(table_stream(spark, d, "text_lines"), out, ck, 2.0)
    return W.batch_sql_result(spark, out)


def stream_running_count(spark: SparkSession, d: str) -> DataFrame:
    """Running word counts, the complete table re-emitted after each batch."""
    out, ck = _dirs(spark, "stream_running_count")
    W.run_running_count(table_stream(spark, d, "text_lines"), out, ck)
    return W.running_count_result(spark, out)


def stream_seeded_count(spark: SparkSession, d: str) -> DataFrame:
    """Running totals per word from the state hello = 1, world = 1, one row per
    occurrence."""
    out, ck = _dirs(spark, "stream_seeded_count")
    W.run_seeded_count(table_stream(spark, d, "text_lines"), out, ck, SEEDED_WORDS)
    return W.seeded_count_result(spark, out)


def stream_windowed_count(spark: SparkSession, d: str) -> DataFrame:
    """Word counts per ten-minute window sliding every two seconds."""
    out, ck = _dirs(spark, "stream_windowed_count")
    W.run_windowed_count(table_stream(spark, d, "text_lines"), out, ck, 600.0, 2.0)
    return W.windowed_count_result(spark, out, 600.0, 2.0)


def stream_blocklist_count(spark: SparkSession, d: str) -> DataFrame:
    """Per-second word counts without the blocked words a, b and c."""
    out, ck = _dirs(spark, "stream_blocklist_count")
    W.run_interval_word_count(table_stream(spark, d, "text_lines"), out, ck, 1.0,
                              blocked=BLOCKED_WORDS)
    return W.interval_word_count_result(spark, out)


def stream_grep_count(spark: SparkSession, d: str) -> DataFrame:
    """Lines containing "the" per second over the union of two line streams."""
    out, ck = _dirs(spark, "stream_grep_count")
    lines = (table_stream(spark, d, "text_lines").select("arrived_at", "line")
             .unionByName(table_stream(spark, d, "page_views").select("arrived_at", "line")))
    W.run_grep_count(lines, out, ck, GREP_NEEDLE, 1.0)
    return W.grep_count_result(spark, out)


def stream_sessions(spark: SparkSession, d: str) -> DataFrame:
    """Sessions of token ids closing after ten seconds of silence."""
    out, ck = _dirs(spark, "stream_sessions")
    SS.run_sessions(table_stream(spark, d, "text_lines"), out, ck, 10.0)
    return SS.sessions_result(spark, out)


# ------------------------------------------------------------------ click streams

def _click_windows(spark: SparkSession, d: str, name: str, part: str, size: float,
                   slide: float) -> tuple[DataFrame, str]:
    out, ck = _dirs(spark, name)
    C.run_click_panes(table_stream(spark, d, "page_views"), out, ck, part, size, slide)
    return C.click_panes(spark, out, part), out


def stream_page_counts(spark: SparkSession, d: str) -> DataFrame:
    """Views per URL over 10-second windows sliding every 2 seconds."""
    panes, _ = _click_windows(spark, d, "stream_page_counts", "pages", 10.0, 2.0)
    return C.page_windows(panes, 10.0, 2.0).select("window_start", "window_end", "url", "views")


def stream_error_rate(spark: SparkSession, d: str) -> DataFrame:
    """Share of non-200 responses per zip over 30-second windows sliding every 2 s."""
    panes, _ = _click_windows(spark, d, "stream_error_rate", "errors", 30.0, 2.0)
    return C.error_windows(panes, 30.0, 2.0).select(
        "window_start", "window_end", "zip", "views", "errors", "rate", "alert")


def stream_active_users(spark: SparkSession, d: str) -> DataFrame:
    """Exact distinct users over 15-second windows sliding every 2 seconds."""
    panes, _ = _click_windows(spark, d, "stream_active_users", "users", 15.0, 2.0)
    return C.user_windows(panes, 15.0, 2.0)


def approx_active_users(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct users per 15 s / 2 s window from mergeable HLL sketches."""
    panes, _ = _click_windows(spark, d, "approx_active_users", "sketches", 15.0, 2.0)
    return C.sketch_windows(panes, 15.0, 2.0)


def stream_modulo_histogram(spark: SparkSession, d: str) -> DataFrame:
    """Views per second by user id modulo 10."""
    out, ck = _dirs(spark, "stream_modulo_histogram")
    C.run_histogram(table_stream(spark, d, "page_views"), out, ck, 1.0, 10)
    return C.histogram_result(spark, out)


def stream_known_users(spark: SparkSession, d: str) -> DataFrame:
    """Click-stream views of known users with their names, per second."""
    out, ck = _dirs(spark, "stream_known_users")
    C.run_known_users(table_stream(spark, d, "page_views"),
                      read_table(spark, d, "known_users").select("user_id", "name"), out, ck, 1.0)
    return C.known_users_result(spark, out)


def stream_offset_ranges(spark: SparkSession, d: str) -> DataFrame:
    """Offset range per batch and topic partition of the voucher topic."""
    out, ck = _dirs(spark, "stream_offset_ranges")
    O.run_offset_ranges(table_stream(spark, d, "voucher_messages"), out, ck)
    return O.offset_ranges_result(spark, out)


# ------------------------------------------------------------------ equivalent SQL

_TOKENS = """
tok AS (
  SELECT arrived_at, unnest(string_split(line, ' ')) AS word FROM text_lines),
words AS (SELECT * FROM tok WHERE word <> '')"""

_VIEWS = r"""
pv0 AS (SELECT arrived_at, line, string_split(line, chr(9)) AS f FROM page_views),
pv AS (
  SELECT arrived_at, f[1] AS url, TRY_CAST(trim(f[2], ' ') AS INTEGER) AS status,
         TRY_CAST(trim(f[3], ' ') AS INTEGER) AS zip, TRY_CAST(trim(f[4], ' ') AS BIGINT) AS user_id
  FROM pv0
  WHERE len(f) >= 4 AND regexp_full_match(trim(f[2], ' '), '[+-]?[0-9]+')
    AND regexp_full_match(trim(f[3], ' '), '[+-]?[0-9]+')
    AND regexp_full_match(trim(f[4], ' '), '[+-]?[0-9]+')),
pvok AS (SELECT * FROM pv WHERE status IS NOT NULL AND zip IS NOT NULL AND user_id IS NOT NULL)"""


def _interval(col: str, seconds: int) -> str:
    us = seconds * 1_000_000
    return f"make_timestamp((epoch_us({col}) // {us}) * {us})"


def _windows(table: str, size: int, slide: int) -> str:
    w, s = size * 1_000_000, slide * 1_000_000
    return (f"(SELECT *, make_timestamp(k * {s}) AS window_start, "
            f"make_timestamp(k * {s} + {w}) AS window_end FROM (SELECT *, "
            f"unnest(range((epoch_us(arrived_at) - {w}) // {s} + 1, "
            f"epoch_us(arrived_at) // {s} + 1)) AS k FROM {table}))")


STREAM_BATCH_WORD_COUNT_SQL = f"""
WITH {_TOKENS.strip()}
SELECT {_interval('arrived_at', 1)} AS batch_start, word, count(*) AS count
FROM words GROUP BY 1, 2
"""

STREAM_BATCH_SQL_SQL = f"""
WITH {_TOKENS.strip()}
SELECT {_interval('arrived_at', 2)} AS batch_start, word, count(*) AS total
FROM words GROUP BY 1, 2
"""

STREAM_RUNNING_COUNT_SQL = f"""
WITH {_TOKENS.strip()}
SELECT word, count(*) AS count FROM words GROUP BY 1
"""

STREAM_SEEDED_COUNT_SQL = f"""
WITH {_TOKENS.strip()},
c AS (SELECT word, count(*) AS n FROM words GROUP BY 1),
s AS (SELECT word, CASE word WHEN 'hello' THEN 1 WHEN 'world' THEN 1 ELSE 0 END AS s FROM c)
SELECT word, unnest(range(s + 1, s + n + 1)) AS total FROM c JOIN s USING (word)
"""

STREAM_WINDOWED_COUNT_SQL = f"""
WITH {_TOKENS.strip()}
SELECT window_start, window_end, word, count(*) AS count
FROM {_windows('words', 600, 2)} GROUP BY 1, 2, 3
"""

STREAM_BLOCKLIST_COUNT_SQL = f"""
WITH {_TOKENS.strip()}
SELECT {_interval('arrived_at', 1)} AS batch_start, word, count(*) AS count
FROM words WHERE word NOT IN ('a', 'b', 'c') GROUP BY 1, 2
"""

STREAM_GREP_COUNT_SQL = f"""
WITH l AS (SELECT arrived_at, line FROM text_lines UNION ALL SELECT arrived_at, line FROM page_views)
SELECT {_interval('arrived_at', 1)} AS batch_start,
       sum(CASE WHEN contains(line, 'the') THEN 1 ELSE 0 END)::BIGINT AS lines
FROM l GROUP BY 1
"""

STREAM_SESSIONS_SQL = f"""
WITH {_TOKENS.strip()},
e AS (SELECT word AS session_id, epoch_us(arrived_at) AS t, count(*) AS n FROM words GROUP BY 1, 2),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY session_id ORDER BY t) <= 10000000
                     THEN 0 ELSE 1 END AS new FROM e),
s AS (SELECT *, sum(new) OVER (PARTITION BY session_id ORDER BY t
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT session_id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t)) AS session_end,
       ((max(t) - min(t)) // 1000)::BIGINT AS duration_ms, sum(n)::BIGINT AS num_events,
       true AS expired
FROM s GROUP BY session_id, sid
"""

STREAM_PAGE_COUNTS_SQL = f"""
WITH {_VIEWS.strip()}
SELECT window_start, window_end, url, count(*) AS views
FROM {_windows('pvok', 10, 2)} GROUP BY 1, 2, 3
"""

STREAM_ERROR_RATE_SQL = f"""
WITH {_VIEWS.strip()}
SELECT window_start, window_end, zip, count(*) AS views,
       sum(CASE WHEN status <> 200 THEN 1 ELSE 0 END)::BIGINT AS errors,
       sum(CASE WHEN status <> 200 THEN 1 ELSE 0 END) / count(*) AS rate,
       sum(CASE WHEN status <> 200 THEN 1 ELSE 0 END) * 100 >= count(*) * 5 AS alert
FROM {_windows('pvok', 30, 2)} GROUP BY 1, 2, 3
"""

STREAM_ACTIVE_USERS_SQL = f"""
WITH {_VIEWS.strip()}
SELECT window_start, window_end, count(DISTINCT user_id) AS users
FROM {_windows('pvok', 15, 2)} GROUP BY 1, 2
"""

STREAM_MODULO_HISTOGRAM_SQL = f"""
WITH {_VIEWS.strip()}
SELECT {_interval('arrived_at', 1)} AS batch_start, (((user_id % 10) + 10) % 10)::INTEGER AS bucket,
       count(*) AS count
FROM pvok GROUP BY 1, 2
"""

STREAM_KNOWN_USERS_SQL = """
WITH f AS (SELECT view_id, arrived_at, string_split(line, chr(9)) AS p FROM page_views),
v AS (
  SELECT view_id, arrived_at, TRY_CAST(p[4] AS BIGINT) AS user_id FROM f
  WHERE len(p) >= 4 AND regexp_full_match(p[2], '[+-]?[0-9]+')
    AND regexp_full_match(p[3], '[+-]?[0-9]+') AND regexp_full_match(p[4], '[+-]?[0-9]+'))
SELECT date_trunc('second', arrived_at) AS batch_start, view_id, user_id, name
FROM v JOIN known_users USING (user_id)
"""


def stream_resume(spark: SparkSession, d: str) -> DataFrame:
    """The voucher topic archived in two runs, of which the second has no checkpoint.

    The first run reaches the middle offset of every partition; the second goes on from the
    offsets stored with the archive.
    """
    root, _ = _dirs(spark, "stream_resume")
    topic = table_stream(spark, d, "voucher_messages")
    middle = read_table(spark, d, "voucher_messages").agg(F.floor(F.avg("offset"))).first()[0] or 0
    archive_messages(topic.filter(F.col("offset") <= middle), f"{root}/archive", f"{root}/first-checkpoint")
    archive_messages(topic, f"{root}/archive", f"{root}/second-checkpoint")
    return archived_messages(spark, f"{root}/archive")


STREAM_RESUME_SQL = """
SELECT topic, "partition", "offset", any_value("timestamp"), any_value(key), any_value(value)
FROM voucher_messages GROUP BY ALL
"""
