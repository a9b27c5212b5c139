"""Click-stream analytics: page counts, error rates, active users, histograms and a
stream-static join, all over epoch-aligned event-time windows of ``arrived_at``.

Sliding windows are computed from panes (the gcd of size and slide): each
micro-batch lands per-pane partial aggregates; additive measures are turned into
window totals by a sweep over the merged panes (``sliding_sums``), distinct users by
spreading the distinct (pane, user) pairs over their windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.functions.parsing import parse_page_views
from kontor.streaming.common import (
    explode_windows, interval_start, pane_seconds, read_batches, run_batches, sliding_sums,
    write_batch)


def parsed_views(views: DataFrame) -> DataFrame:
    """(arrived_at, url, status, zip, user_id) of well-formed click lines."""
    return parse_page_views(views, keep=("arrived_at",), strict=True)


# ------------------------------------------------------------------ per-pane partials

def page_panes(views: DataFrame, pane: float) -> DataFrame:
    return (parsed_views(views).withColumn("pane", interval_start("arrived_at", pane))
            .groupBy("pane", "url").agg(F.count(F.lit(1)).alias("views")))


def error_panes(views: DataFrame, pane: float) -> DataFrame:
    return (parsed_views(views).withColumn("pane", interval_start("arrived_at", pane))
            .groupBy("pane", "zip")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.sum(F.when(F.col("status") != 200, 1).otherwise(0)).cast("long").alias("errors")))


def user_panes(views: DataFrame, pane: float) -> DataFrame:
    return (parsed_views(views).select(interval_start("arrived_at", pane).alias("pane"), "user_id")
            .distinct())


def sketch_panes(views: DataFrame, pane: float, lg_k: int = 14) -> DataFrame:
    """One mergeable HyperLogLog sketch of the users of each pane."""
    return (parsed_views(views).withColumn("pane", interval_start("arrived_at", pane))
            .groupBy("pane").agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch")))


# ------------------------------------------------------------------ windows from panes

def page_windows(panes: DataFrame, size: float, slide: float) -> DataFrame:
    return sliding_sums(panes, ["url"], "pane", ["views"], size, slide)


def error_windows(panes: DataFrame, size: float, slide: float, threshold_pct: int = 5) -> DataFrame:
    """Views, errors, rate and ``alert`` (errors / views >= threshold, exactly)."""
    out = sliding_sums(panes, ["zip"], "pane", ["views", "errors"], size, slide)
    return out.withColumns({
        "rate": F.col("errors") / F.col("views"),
        "alert": F.col("errors") * 100 >= F.col("views") * threshold_pct,
    })


def user_windows(panes: DataFrame, size: float, slide: float) -> DataFrame:
    spread = explode_windows(panes.distinct(), "pane", pane_seconds(size, slide), size, slide)
    return (spread.select("window_start", "window_end", "user_id").distinct()
            .groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("users")))


def sketch_windows(panes: DataFrame, size: float, slide: float) -> DataFrame:
    merged = panes.groupBy("pane").agg(F.hll_union_agg("sketch", True).alias("sketch"))
    spread = explode_windows(merged, "pane", pane_seconds(size, slide), size, slide)
    return (spread.groupBy("window_start", "window_end")
            .agg(F.hll_union_agg("sketch", True).alias("sketch"))
            .select("window_start", "window_end",
                    F.hll_sketch_estimate("sketch").cast("double").alias("users_estimate")))


def modulo_histogram(views: DataFrame, seconds: float = 1.0, modulus: int = 10) -> DataFrame:
    """Views per (interval, user id modulo ``modulus``), taken in 0..modulus-1."""
    return (parsed_views(views)
            .select(interval_start("arrived_at", seconds).alias("batch_start"),
                    F.pmod("user_id", F.lit(modulus)).cast("int").alias("bucket"))
            .groupBy("batch_start", "bucket").agg(F.count(F.lit(1)).alias("count")))


# ------------------------------------------------------------------ stream runners

PANE_SCHEMAS = {
    "pages": T.StructType([T.StructField("pane", T.TimestampType()),
                           T.StructField("url", T.StringType()),
                           T.StructField("views", T.LongType())]),
    "errors": T.StructType([T.StructField("pane", T.TimestampType()),
                            T.StructField("zip", T.IntegerType()),
                            T.StructField("views", T.LongType()),
                            T.StructField("errors", T.LongType())]),
    "users": T.StructType([T.StructField("pane", T.TimestampType()),
                           T.StructField("user_id", T.LongType())]),
    "sketches": T.StructType([T.StructField("pane", T.TimestampType()),
                              T.StructField("sketch", T.BinaryType())]),
    "histogram": T.StructType([T.StructField("batch_start", T.TimestampType()),
                               T.StructField("bucket", T.IntegerType()),
                               T.StructField("count", T.LongType())]),
}

PANE_STEPS = {
    "pages": page_panes, "errors": error_panes, "users": user_panes, "sketches": sketch_panes,
}


def run_click_panes(stream: DataFrame, out: str, checkpoint: str, part: str, size: float,
                    slide: float) -> None:
    """Land per-pane partials of one click-stream job (``part``) for every batch."""
    pane = pane_seconds(size, slide)
    step_fn = PANE_STEPS[part]

    def step(batch: DataFrame, batch_id: int) -> None:
        write_batch(step_fn(batch, pane), out, part, batch_id)

    run_batches(stream.select("arrived_at", "line"), step, checkpoint)


def click_panes(spark: SparkSession, out: str, part: str) -> DataFrame:
    return read_batches(spark, out, part, PANE_SCHEMAS[part]).drop("batch_id")


def run_histogram(stream: DataFrame, out: str, checkpoint: str, seconds: float = 1.0,
                  modulus: int = 10) -> None:
    def step(batch: DataFrame, batch_id: int) -> None:
        write_batch(modulo_histogram(batch, seconds, modulus), out, "histogram", batch_id)

    run_batches(stream.select("arrived_at", "line"), step, checkpoint)


def histogram_result(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, out, "histogram", PANE_SCHEMAS["histogram"])
    return rows.groupBy("batch_start", "bucket").agg(F.sum("count").cast("long").alias("count"))


# ------------------------------------------------------------------ stream-static join

def run_known_users(stream: DataFrame, users: DataFrame, out: str, checkpoint: str,
                    seconds: float = 1.0, printed: int = 10) -> None:
    """Join every micro-batch to the static user list, land the matching views and print
    up to ``printed`` of their names."""
    def step(batch: DataFrame, batch_id: int) -> None:
        views = parse_page_views(batch, keep=("arrived_at", "view_id"), strict=True)
        hits = (views.join(users, "user_id")
                .select(interval_start("arrived_at", seconds).alias("batch_start"),
                        "view_id", "user_id", "name"))
        write_batch(hits, out, "known", batch_id)
        landed = batch.sparkSession.read.schema(KNOWN_SCHEMA).parquet(f"{out}/known/batch_id={batch_id}")
        landed.select("name").show(printed, truncate=False)

    run_batches(stream, step, checkpoint)


def known_users_result(spark: SparkSession, out: str) -> DataFrame:
    """All landed views of known users."""
    return read_batches(spark, out, "known", KNOWN_SCHEMA).drop("batch_id")


KNOWN_SCHEMA = T.StructType([
    T.StructField("batch_start", T.TimestampType()), T.StructField("view_id", T.LongType()),
    T.StructField("user_id", T.LongType()), T.StructField("name", T.StringType())])
