"""An archive of a message topic that knows where to go on.

``rows/part=<n>`` holds the messages of the n-th batch, and ``offsets/part=<n>``, written
after them, the next offset of every partition of the topic. A batch reads the latest
offsets, leaves out messages before them and writes the next part. A part without offsets
was never finished: it is not read, and the next batch writes it anew. So no message is lost
or stored twice wherever a run stops, with its checkpoint or without.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.streaming.common import read_batches, run_batches

PLACE = ["topic", "partition"]
OFFSETS = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                        T.StructField("next_offset", T.LongType())])
MESSAGES = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                         T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
                         T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def _finished(spark: SparkSession, archive: str) -> tuple[DataFrame, int]:
    """The stored offsets with their part, and the number of the last finished part."""
    stored = read_batches(spark, archive, "offsets", OFFSETS, numbered="part")
    last = stored.agg(F.max("part")).first()[0]
    return stored, -1 if last is None else last


def next_offsets(spark: SparkSession, archive: str) -> DataFrame:
    """The next offset to read for each partition of the topic: topic, partition, next_offset."""
    stored, last = _finished(spark, archive)
    return stored.filter(F.col("part") == last).drop("part")


def starting_offsets(spark: SparkSession, archive: str) -> str:
    """The next offsets as Kafka's ``startingOffsets`` takes them, or ``earliest`` for a new
    archive. They name the partitions known so far."""
    found: dict[str, dict[str, int]] = {}
    for r in next_offsets(spark, archive).collect():
        found.setdefault(r["topic"], {})[str(r["partition"])] = r["next_offset"]
    return json.dumps(found) if found else "earliest"


def archive_messages(stream: DataFrame, archive: str, checkpoint: str, **trigger):
    """Append the messages of a topic to ``archive``, each (topic, partition, offset) once.

    Every partition must deliver its messages in the order of their offsets; copies may come
    at any time. Partitions without a stored offset are read from their first message. Keys
    and values are stored as they are, null and undecodable ones too. ``trigger`` is passed on
    to ``run_batches``.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _, last = _finished(spark, archive)
        known = next_offsets(spark, archive)
        fresh = (batch.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGES]).join(known, PLACE, "left")
                 .filter(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))).drop("next_offset")
                 .dropDuplicates([*PLACE, "offset"]))
        part = f"part={last + 1}"
        fresh.write.mode("overwrite").parquet(f"{archive}/rows/{part}")
        written = spark.read.schema(MESSAGES).parquet(f"{archive}/rows/{part}")
        reached = written.select(*PLACE, (F.col("offset") + 1).alias("next_offset")).unionByName(known)
        (reached.groupBy(*PLACE).agg(F.max("next_offset").alias("next_offset"))
         .write.mode("overwrite").parquet(f"{archive}/offsets/{part}"))

    return run_batches(stream, step, checkpoint, **trigger)


def archived_messages(spark: SparkSession, archive: str) -> DataFrame:
    """All messages of finished parts."""
    _, last = _finished(spark, archive)
    return (read_batches(spark, archive, "rows", MESSAGES, numbered="part")
            .filter(F.col("part") <= last).drop("part"))
