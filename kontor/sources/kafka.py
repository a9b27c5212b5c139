"""Kafka source and sink.

They need the ``spark-sql-kafka`` connector on the classpath. Every job that reads or
writes a topic also accepts a message table with the same columns (topic, partition,
offset, timestamp, key, value), so the same code runs over files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def kafka_stream(spark: SparkSession, servers: str, topics: str,
                 options: Mapping[str, str] | None = None) -> DataFrame:
    """Subscribe to topics; key and value arrive as UTF-8 strings."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return as_messages(reader.load())


def kafka_batch(spark: SparkSession, servers: str, topics: str,
                options: Mapping[str, str] | None = None) -> DataFrame:
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return as_messages(reader.load())


def as_messages(raw: DataFrame) -> DataFrame:
    """Kafka rows to the message-table columns, bytes decoded as UTF-8."""
    return raw.select(
        "topic", F.col("partition").cast("int"), F.col("offset").cast("long"), "timestamp",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def kafka_write(df: DataFrame, servers: str, topic: str) -> None:
    """Publish ``key`` (may be null) and ``value`` string columns to a topic."""
    (df.select(F.col("key").cast("string"), F.col("value").cast("string"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


def kafka_write_stream(df: DataFrame, servers: str, topic: str, checkpoint: str):
    return (df.select(F.col("key").cast("string"), F.col("value").cast("string"))
            .writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).start())
