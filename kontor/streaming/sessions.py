"""Sessionization: events of one id at most ``gap`` apart form a session.

A session is an interval with a count, and intervals merge: a new event only needs the
sessions next to it, never the events they were built from. Each micro-batch cuts its own
events into sessions and merges them with those that are still open.

Events are cut with a two-phase plan that splits hot ids by time bucket: first inside each
(id, bucket), then only the sessions touching a bucket edge are merged across buckets. No
single task sees all events of an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.functions.text import space_tokens
from kontor.streaming.common import MICROS, path_exists, read_batches, run_batches, write_batch

# Times are microseconds. ``sign`` is -1 where a settled session is taken back because late
# events change it; ``changed`` marks the sessions that events of the batch belong to.
SESSION_SCHEMA = T.StructType([T.StructField("session_id", T.StringType()),
                               T.StructField("start", T.LongType()),
                               T.StructField("end", T.LongType()),
                               T.StructField("n", T.LongType()),
                               T.StructField("sign", T.IntegerType()),
                               T.StructField("changed", T.BooleanType()),
                               T.StructField("expired", T.BooleanType()),
                               T.StructField("settled", T.BooleanType())])
INTERVAL = ["session_id", "start", "end", "n"]


def token_events(lines: DataFrame) -> DataFrame:
    """Each token of a line is an event of session id = token at the line's time,
    pre-counted per (id, time)."""
    return (lines.select(F.explode(space_tokens("line")).alias("session_id"),
                         F.col("arrived_at").alias("ts"))
            .groupBy("session_id", "ts").agg(F.count(F.lit(1)).alias("n")))


def merge_sessions(sessions: DataFrame, gap: int) -> DataFrame:
    """Join sessions (session_id, start, end, n, changed) of one id that lie at most ``gap``
    microseconds apart. A joined session has changed if one of its parts has."""
    by_start = Window.partitionBy("session_id").orderBy("start")
    prior_end = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(prior_end.isNull() | (F.col("start") - prior_end > gap), 1).otherwise(0)
    return (sessions.withColumn("_new", fresh)
            .withColumn("_sid", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("session_id", "_sid")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n"),
                 F.max("changed").alias("changed"))
            .drop("_sid"))


def sessionize(events: DataFrame, gap: int, bucket_s: float = 3600.0) -> DataFrame:
    """Sessions (session_id, start, end, n, changed) of (session_id, ts, n) events.

    A pause over ``gap`` microseconds starts a new session. Events without a time are left out.
    """
    width = int(round(bucket_s * MICROS))
    timed = events.filter("ts is not null").select("session_id", F.unix_micros("ts").alias("t"), "n") \
        .withColumn("b", F.floor(F.col("t") / width).cast("long"))
    w = Window.partitionBy("session_id", "b").orderBy("t")
    local = (timed.withColumn("_new", F.when(F.lag("t").over(w).isNull()
                                             | (F.col("t") - F.lag("t").over(w) > gap), 1)
                              .otherwise(0))
             .withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding,
                                                                  Window.currentRow)))
             .groupBy("session_id", "b", "_sid")
             .agg(F.min("t").alias("start"), F.max("t").alias("end"), F.sum("n").alias("n"))
             .withColumn("changed", F.lit(True)))
    edge = ((F.col("start") < F.col("b") * width + gap)
            | (F.col("end") >= (F.col("b") + 1) * width - gap))
    columns = [*INTERVAL, "changed"]
    return (local.filter(~edge).select(columns)
            .unionByName(merge_sessions(local.filter(edge).select(columns), gap)))


def _settled(sessions: DataFrame) -> DataFrame:
    """Settled sessions that no later batch has taken back."""
    return (sessions.filter("settled").groupBy(*INTERVAL).agg(F.sum("sign").alias("times"))
            .filter("times > 0").select(INTERVAL))


def run_sessions(stream: DataFrame, out: str, checkpoint: str, gap_s: float = 10.0, late_s: float = 600.0) -> None:
    """Merge the sessions of every micro-batch with the stored ones.

    A batch reads the sessions that the batch before it left unsettled, and writes those and
    its own, merged, to its folder under ``out/sessions``. A session is settled once it ended
    more than the gap and ``late_s`` before the newest event. Events later than that are
    counted as well: the batch then looks up the settled sessions next to them, takes those
    back and writes them anew. A batch that runs twice overwrites its own folder.
    """
    gap, late = int(round(gap_s * MICROS)), int(round(late_s * MICROS))

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(sessionize(token_events(batch), gap), out, "arrived", batch_id)
        arrived = spark.read.schema(SESSION_SCHEMA).parquet(f"{out}/arrived/batch_id={batch_id}") \
            .select(*INTERVAL, "changed")
        before = unsettled_sessions(spark, out, batch_id - 1)
        known = before.agg(F.max("end")).first()[0]
        first, last = arrived.agg(F.min("start"), F.max("end")).first()
        newest = max((t for t in (known, last) if t is not None), default=None)
        # Sessions of one batch lie apart already, so only those that start near stored ones can join.
        beside = F.lit(False) if known is None else F.col("start") <= known + gap
        parts = arrived.filter(beside).unionByName(before.withColumn("changed", F.lit(False)))
        taken_back = None
        if known is not None and first is not None and first < known - late:
            spans = (arrived.filter(F.col("start") < known - late).groupBy("session_id")
                     .agg((F.min("start") - gap).alias("from"), (F.max("end") + gap).alias("to")))
            earlier = (read_batches(spark, out, "sessions", SESSION_SCHEMA)
                       .filter((F.col("batch_id") < batch_id) & (F.col("end") >= first - gap)))
            near = (F.col("end") >= F.col("from")) & (F.col("start") <= F.col("to"))
            taken_back = _settled(earlier).join(spans, "session_id").filter(near).select(INTERVAL)
            write_batch(taken_back, out, "reopened", batch_id)
            taken_back = spark.read.parquet(f"{out}/reopened/batch_id={batch_id}")
            parts = parts.unionByName(taken_back.withColumn("changed", F.lit(False)))
        since = F.lit(newest).cast("long") - F.col("end")
        merged = merge_sessions(parts, gap).unionByName(arrived.filter(~beside))
        rows = merged.select(
            *INTERVAL, F.lit(1).alias("sign"), "changed", (since > gap).alias("expired"),
            (since > gap + late).alias("settled"))
        if taken_back is not None:
            rows = rows.unionByName(taken_back.select(
                *INTERVAL, F.lit(-1).alias("sign"), F.lit(False).alias("changed"), F.lit(True).alias("expired"),
                F.lit(True).alias("settled")))
        write_batch(rows, out, "sessions", batch_id)

    run_batches(stream.select("arrived_at", "line"), step, checkpoint)


def unsettled_sessions(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """The sessions that batch ``batch_id`` left open to further events; none before the first."""
    path = f"{out}/sessions/batch_id={batch_id}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], SESSION_SCHEMA).select(INTERVAL)
    return spark.read.schema(SESSION_SCHEMA).parquet(path).filter("not settled").select(INTERVAL)


def _described(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        *[c for c in sessions.columns if c == "batch_id"],
        "session_id",
        F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"),
        F.floor((F.col("end") - F.col("start")) / 1000).cast("long").alias("duration_ms"),
        F.col("n").cast("long").alias("num_events"),
        "expired")


def session_updates(spark: SparkSession, out: str) -> DataFrame:
    """Every batch's new state of the sessions it changed: the sessions' columns and batch_id.

    ``expired`` is true where the newest event seen lay more than the gap after the session.
    """
    return _described(read_batches(spark, out, "sessions", SESSION_SCHEMA).filter("changed"))


def sessions_result(spark: SparkSession, out: str) -> DataFrame:
    """All sessions once the stream has ended: session_id, session_start, session_end,
    duration_ms, num_events, expired."""
    stored = read_batches(spark, out, "sessions", SESSION_SCHEMA)
    last = stored.agg(F.max("batch_id")).first()[0]
    still_open = unsettled_sessions(spark, out, -1 if last is None else last)
    return _described(_settled(stored).unionByName(still_open).withColumn("expired", F.lit(True)))
