"""Offset bookkeeping of a message stream: which offsets each micro-batch read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.streaming.common import read_batches, run_batches, write_batch

RANGE_SCHEMA = T.StructType([T.StructField("topic", T.StringType()),
                             T.StructField("partition", T.IntegerType()),
                             T.StructField("from_offset", T.LongType()),
                             T.StructField("until_offset", T.LongType())])


def batch_ranges(batch: DataFrame, done: DataFrame | None = None) -> DataFrame:
    """Per (topic, partition): smallest offset read and largest + 1.

    Offsets below ``done`` (the end of the ranges already reported) are redelivered
    copies and do not widen the range.
    """
    rows = batch.select("topic", "partition", "offset")
    if done is not None:
        rows = (rows.join(done, ["topic", "partition"], "left")
                .filter(F.col("done").isNull() | (F.col("offset") >= F.col("done"))))
    return rows.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"))


def run_offset_ranges(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Report the offset range of every non-empty micro-batch under ``out/ranges``."""
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = (read_batches(spark, out, "ranges", RANGE_SCHEMA)
                .filter(F.col("batch_id") < batch_id)
                .groupBy("topic", "partition").agg(F.max("until_offset").alias("done")))
        write_batch(batch_ranges(batch, done), out, "ranges", batch_id)

    run_batches(stream.select("topic", "partition", "offset"), step, checkpoint)


def offset_ranges_result(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "ranges", RANGE_SCHEMA).select(
        "batch_id", "topic", "partition", "from_offset", "until_offset")
