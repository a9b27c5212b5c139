"""Structured Streaming plumbing shared by the stream jobs.

Stream jobs here follow one pattern: ``readStream`` from a watched folder (or a Kafka
topic), a ``foreachBatch`` step that writes native partial aggregates of the
micro-batch into ``<out>/<part>/batch_id=<n>`` (overwrite, so a replayed batch
replaces itself: exactly once), and a final read that merges the partials. Results
therefore do not depend on how the stream was cut into micro-batches, late rows are
never dropped, and no state store grows without bound.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.session import table_path

MICROS = 1_000_000
WINDOWS_PER_BLOCK = 4096


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name``: the part files of its folder, or its one file.

    A table stored as a folder is watched for new part files. A single file cannot be
    watched, so its parent folder is, for files of that name.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return folder_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    reader = (spark.readStream.schema(schema)
              .option("pathGlobFilter", f"{name}.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(tables_dir)


def folder_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream new files of format ``fmt`` from a watched folder."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def run_batches(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                once: bool = True, processing_time: str | None = None, name: str | None = None):
    """Run ``fn`` on every micro-batch with a checkpoint.

    With ``once`` the query processes everything available and stops (a restart with
    the same checkpoint resumes after the last committed batch); otherwise it keeps
    running on a processing-time trigger and the query handle is returned.
    """
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if once:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        return q
    return writer.trigger(processingTime=processing_time or "1 second").start()


def write_batch(df: DataFrame, root: str, part: str, batch_id: int, by: str | None = None) -> None:
    """Write one micro-batch's rows under ``root/part/batch_id=<n>`` (idempotent), with a
    folder and one file for each value of column ``by``."""
    writer = (df.repartition(by) if by else df).write.mode("overwrite")
    (writer.partitionBy(by) if by else writer).parquet(f"{root}/{part}/batch_id={batch_id}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(p).isDirectory())


def read_batches(spark: SparkSession, root: str, part: str, schema: T.StructType,
                 numbered: str = "batch_id") -> DataFrame:
    """All micro-batch outputs of ``part`` with their number, ``batch_id`` (empty if none ran)."""
    path = f"{root}/{part}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], T.StructType(
            schema.fields + [T.StructField(numbered, T.LongType())]))
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields],
                     F.col(numbered).cast("long"))


# ------------------------------------------------------------------ event-time helpers

def interval_start(ts: Column | str, seconds: float) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    width = int(round(seconds * MICROS))
    return F.timestamp_micros(F.floor(F.unix_micros(t) / width) * width)


def pane_seconds(size: float, slide: float) -> float:
    """Largest pane that never straddles a sliding-window boundary."""
    a, b = int(round(size * MICROS)), int(round(slide * MICROS))
    return math.gcd(a, b) / MICROS


def windows_of_pane(pane: Column | str, pane_s: float, size: float, slide: float) -> Column:
    """Starts of every sliding window [s, s + size), s a multiple of ``slide``, that
    contains the whole pane [pane, pane + pane_s)."""
    p = F.unix_micros(F.col(pane) if isinstance(pane, str) else pane)
    g, w, s = (int(round(x * MICROS)) for x in (pane_s, size, slide))
    first = F.ceil((p + F.lit(g - w)) / F.lit(s)).cast("long")
    last = F.floor(p / F.lit(s)).cast("long")
    return F.transform(F.sequence(first, last), lambda k: F.timestamp_micros(k * F.lit(s)))


def explode_windows(df: DataFrame, pane: str, pane_s: float, size: float, slide: float) -> DataFrame:
    """One row per (sliding window, pane row); adds window_start and window_end."""
    out = df.withColumn("window_start", F.explode(windows_of_pane(pane, pane_s, size, slide)))
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(int(round(size * MICROS))))
    return out.withColumn("window_end", end)


def start_console(stream: DataFrame, mode: str = "update", checkpoint: str | None = None,
                  rows: int = 20):
    """Print each micro-batch's result to the console (complete, update or append)."""
    writer = (stream.writeStream.outputMode(mode).format("console")
              .option("numRows", str(rows)).option("truncate", "false"))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def sliding_sums(panes: DataFrame, keys: list[str], pane: str, measures: list[str],
                 size: float, slide: float) -> DataFrame:
    """Sums of ``measures`` per sliding window [s, s + size) and key, from pane rows.

    A sweep instead of spreading every pane over all its windows: each pane adds its
    measures at the first window index that contains it and removes them after the
    last. A running sum over these changes gives the totals from one change to the next, and
    every window in between takes them as they are, so windows are neither sorted nor summed.

    Ranges are cut at every ``WINDOWS_PER_BLOCK``-th index, and each block of a key is swept
    by itself, so the windows of a very frequent key spread over as many tasks as it has blocks.
    """
    g, w, s = (int(round(x * MICROS)) for x in (pane_seconds(size, slide), size, slide))
    merged = panes.groupBy(*keys, pane).agg(*[F.sum(m).alias(m) for m in measures])
    p = F.unix_micros(pane)
    ranged = merged.select(*keys, *measures,
                           F.ceil((p + F.lit(g - w)) / F.lit(s)).cast("long").alias("_kf"),
                           F.floor(p / F.lit(s)).cast("long").alias("_kl"))
    block = F.lit(WINDOWS_PER_BLOCK)
    ranged = ranged.withColumn("_block", F.explode(F.sequence(F.floor(F.col("_kf") / block), F.floor(F.col("_kl") / block))))
    ranged = ranged.withColumns({"_kf": F.greatest("_kf", F.col("_block") * block),
                                 "_kl": F.least("_kl", (F.col("_block") + 1) * block - 1)})
    out, keys = keys, [*keys, "_block"]
    plus = ranged.select(*keys, F.col("_kf").alias("_k"), F.lit(1).alias("_panes"), *measures)
    minus = ranged.select(*keys, (F.col("_kl") + 1).alias("_k"), F.lit(-1).alias("_panes"),
                          *[(-F.col(m)).alias(m) for m in measures])
    sums = ["_panes", *measures]
    changes = plus.unionByName(minus).groupBy(*keys, "_k").agg(*[F.sum(m).alias(m) for m in sums])
    run = Window.partitionBy(*keys).orderBy("_k")
    spans = changes.select(*keys, "_k", F.lead("_k").over(run).alias("_next"), *[F.sum(m).over(run).alias(m) for m in sums])
    swept = (spans.filter(F.col("_panes") > 0)
             .select(*out, *measures, F.explode(F.sequence(F.col("_k"), F.col("_next") - 1)).alias("_k")))
    return swept.select(
        F.timestamp_micros(F.col("_k") * F.lit(s)).alias("window_start"),
        F.timestamp_micros(F.col("_k") * F.lit(s) + F.lit(w)).alias("window_end"),
        *out, *[F.col(m).cast("long").alias(m) for m in measures])
