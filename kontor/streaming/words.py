"""Word-count streams over timestamped text lines.

Every job has a per-micro-batch step (a pure DataFrame function, also usable on a
static table) and a merge step over the landed partials, so the streamed result
equals the batch result of the same rows however the stream is cut.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.functions.text import space_tokens
from kontor.streaming.common import (
    interval_start, pane_seconds, path_exists, read_batches, run_batches, sliding_sums, write_batch)

SNAPSHOT_EVERY = 20
COUNT_SCHEMA = T.StructType([T.StructField("batch_start", T.TimestampType()),
                             T.StructField("word", T.StringType()),
                             T.StructField("count", T.LongType())])


def interval_tokens(lines: DataFrame, seconds: float, ts: str = "arrived_at",
                    line: str = "line") -> DataFrame:
    """(batch_start, word) per token; the interval is the epoch-aligned one of ``ts``."""
    return lines.select(interval_start(ts, seconds).alias("batch_start"),
                        F.explode(space_tokens(line)).alias("word"))


def interval_counts(lines: DataFrame, seconds: float, blocked: Sequence[str] = ()) -> DataFrame:
    """Token counts per (interval, word), leaving out ``blocked`` words."""
    tokens = interval_tokens(lines, seconds)
    if blocked:
        tokens = tokens.filter(~F.col("word").isin(list(blocked)))
    return tokens.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count"))


def merge_counts(partials: DataFrame, keys: Sequence[str], measure: str = "count") -> DataFrame:
    return partials.groupBy(*keys).agg(F.sum(measure).cast("long").alias(measure))


# ------------------------------------------------------------------ per-interval counts

def run_interval_word_count(stream: DataFrame, out: str, checkpoint: str, seconds: float = 1.0,
                            blocked: Sequence[str] = ()) -> None:
    """Per micro-batch: counts per (interval, word), appended under ``out/counts``.

    Blocked words are dropped. ``out/dropped`` holds each batch's dropped occurrences and
    their running total. The first run stores ``blocked`` under ``out/blocklist``; later
    runs go on with the stored list and total, whatever they are given.
    """
    blocked = _stored_blocklist(stream.sparkSession, out, blocked)

    def step(batch: DataFrame, batch_id: int) -> None:
        tokens = interval_tokens(batch, seconds).persist()
        try:
            kept = tokens.filter(~F.col("word").isin(list(blocked))) if blocked else tokens
            write_batch(kept.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count")),
                        out, "counts", batch_id)
            if blocked:
                dropped = tokens.filter(F.col("word").isin(list(blocked))).agg(F.count(F.lit(1)).alias("dropped"))
                before = dropped_total(batch.sparkSession, out, batch_id)
                write_batch(dropped.withColumn("total", F.col("dropped") + before), out, "dropped", batch_id)
        finally:
            tokens.unpersist()

    run_batches(stream.select("arrived_at", "line"), step, checkpoint)


def interval_word_count_result(spark: SparkSession, out: str) -> DataFrame:
    return merge_counts(read_batches(spark, out, "counts", COUNT_SCHEMA),
                        ["batch_start", "word"])


def _stored_blocklist(spark: SparkSession, out: str, given: Sequence[str]) -> list[str]:
    path = f"{out}/blocklist"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([(w,) for w in given], "word string").write.mode("overwrite").parquet(path)
    return [r["word"] for r in spark.read.parquet(path).collect()]


def dropped_total(spark: SparkSession, out: str, before_batch: int | None = None) -> int:
    """Running total of dropped occurrences after the latest batch, or before a given one."""
    rows = read_batches(spark, out, "dropped", T.StructType([T.StructField("total", T.LongType())]))
    if before_batch is not None:
        rows = rows.filter(F.col("batch_id") == before_batch - 1)
    return rows.agg(F.max("total")).first()[0] or 0


# ------------------------------------------------------------------ per-batch SQL

WORDS_SQL = ("SELECT batch_start, word, count(*) AS total FROM {view} "
             "GROUP BY batch_start, word")


def run_batch_sql(stream: DataFrame, out: str, checkpoint: str, seconds: float = 2.0,
                  sql: str = WORDS_SQL, view: str = "words") -> None:
    """Register each micro-batch's tokens as a view and aggregate them with SQL text."""
    def step(batch: DataFrame, batch_id: int) -> None:
        interval_tokens(batch, seconds).createOrReplaceTempView(view)
        write_batch(batch.sparkSession.sql(sql.format(view=view)), out, "totals", batch_id)

    run_batches(stream.select("arrived_at", "line"), step, checkpoint)


def batch_sql_result(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType([T.StructField("batch_start", T.TimestampType()),
                           T.StructField("word", T.StringType()),
                           T.StructField("total", T.LongType())])
    return merge_counts(read_batches(spark, out, "totals", schema), ["batch_start", "word"],
                        "total")


# ------------------------------------------------------------------ running count

def run_running_count(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Running counts kept in the state store (complete mode); the whole table is
    written after every batch under ``out/complete/batch_id=<n>``."""
    counts = (stream.select(F.explode(space_tokens("line")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))

    def step(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, "complete", batch_id)

    q = (counts.writeStream.outputMode("complete").foreachBatch(step)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def running_count_result(spark: SparkSession, out: str) -> DataFrame:
    """The table emitted after the last batch."""
    schema = T.StructType([T.StructField("word", T.StringType()),
                           T.StructField("count", T.LongType())])
    rows = read_batches(spark, out, "complete", schema)
    last = rows.agg(F.max("batch_id")).collect()[0][0]
    return rows.filter(F.col("batch_id") == F.lit(last)).select("word", "count")


# ------------------------------------------------------------------ seeded running count

def run_seeded_count(stream: DataFrame, out: str, checkpoint: str,
                     initial: Mapping[str, int]) -> None:
    """Per-word running totals from an initial state; one output row per occurrence.

    Each micro-batch is counted natively per word; the previous totals of the words it
    touches are read from the state that earlier batches left, and the occurrences get
    the totals ``prev + 1 .. prev + count``. State is a snapshot of all totals
    (``out/snapshots``), written every ``SNAPSHOT_EVERY`` batches, and the changed totals of
    each batch since (``out/state``). A replayed batch reads only what earlier ones wrote and
    overwrites its own, so it changes nothing.
    """
    state_schema = T.StructType([T.StructField("word", T.StringType()),
                                 T.StructField("total", T.LongType())])

    def totals(spark: SparkSession, start: int, end: int) -> DataFrame:
        """Totals before batch ``end``, the latest being the greatest: the snapshot taken before
        batch ``start`` and the changes since."""
        base = (spark.read.schema(state_schema).parquet(f"{out}/snapshots/batch_id={start}") if start else
                spark.createDataFrame([(k, int(v)) for k, v in initial.items()], state_schema))
        changes = read_batches(spark, out, "state", state_schema)
        return base.unionByName(changes.filter(F.col("batch_id").between(start, end - 1)).drop("batch_id"))

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = (batch.select(F.explode(space_tokens("line")).alias("word"))
                  .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            whole = totals(spark, batch_id - SNAPSHOT_EVERY, batch_id)
            write_batch(whole.groupBy("word").agg(F.max("total").alias("total")), out, "snapshots", batch_id)
        earlier = totals(spark, batch_id // SNAPSHOT_EVERY * SNAPSHOT_EVERY, batch_id)
        prev = (earlier.join(counts.select("word"), "word", "left_semi")
                .groupBy("word").agg(F.max("total").alias("prev")))
        joined = (counts.join(prev, "word", "left")
                  .withColumn("prev", F.coalesce("prev", F.lit(0).cast("long")))).persist()
        try:
            rows = joined.select("word", F.explode(F.sequence(F.col("prev") + 1,
                                                              F.col("prev") + F.col("n")))
                                 .alias("total"))
            write_batch(rows, out, "rows", batch_id)
            write_batch(joined.select("word", (F.col("prev") + F.col("n")).alias("total")),
                        out, "state", batch_id)
        finally:
            joined.unpersist()

    run_batches(stream.select("line"), step, checkpoint)


def seeded_count_result(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType([T.StructField("word", T.StringType()),
                           T.StructField("total", T.LongType())])
    return read_batches(spark, out, "rows", schema).drop("batch_id")


# ------------------------------------------------------------------ sliding windows

def run_windowed_count(stream: DataFrame, out: str, checkpoint: str, size: float,
                       slide: float) -> None:
    """Per micro-batch: counts per (pane, word), panes being the gcd of size and slide."""
    pane = pane_seconds(size, slide)

    def step(batch: DataFrame, batch_id: int) -> None:
        write_batch(interval_counts(batch, pane), out, "panes", batch_id)

    run_batches(stream.select("arrived_at", "line"), step, checkpoint)


def windows_from_panes(panes: DataFrame, size: float, slide: float) -> DataFrame:
    """Sliding-window word counts from pane counts (see ``sliding_sums``)."""
    return sliding_sums(panes, ["word"], "batch_start", ["count"], size, slide).select(
        "window_start", "window_end", "word", "count")


def windowed_count_result(spark: SparkSession, out: str, size: float, slide: float) -> DataFrame:
    return windows_from_panes(read_batches(spark, out, "panes", COUNT_SCHEMA), size, slide)


# ------------------------------------------------------------------ grep

def run_grep_count(stream: DataFrame, out: str, checkpoint: str, needle: str,
                   seconds: float = 1.0) -> None:
    """Per micro-batch: lines per interval and how many contain ``needle``."""
    def step(batch: DataFrame, batch_id: int) -> None:
        part = (batch.select(interval_start("arrived_at", seconds).alias("batch_start"),
                             F.col("line").contains(needle).alias("hit"))
                .groupBy("batch_start")
                .agg(F.sum(F.when(F.col("hit"), 1).otherwise(0)).cast("long").alias("lines")))
        write_batch(part, out, "lines", batch_id)

    run_batches(stream, step, checkpoint)


def grep_count_result(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType([T.StructField("batch_start", T.TimestampType()),
                           T.StructField("lines", T.LongType())])
    return merge_counts(read_batches(spark, out, "lines", schema), ["batch_start"], "lines")
