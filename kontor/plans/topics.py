"""The ledger's message jobs between a database and Kafka topics.

They do the same work as the jobs over tables in ``kontor.plans.ledger_streams`` and need
the Kafka connector and the database's driver on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kontor.plans.ledger_streams import publish_vouchers
from kontor.sources import jdbc, kafka
from kontor.streaming import ledger as SL


def publish_journal(spark: SparkSession, shards: Sequence[jdbc.Database], servers: str, topic: str,
                    table: str = "journal_lines", company: int | None = None, period: int | None = None,
                    readers: int = 8) -> None:
    """Publish the journal of one or more databases as one message per voucher.

    Each database is read in ``readers`` ranges of voucher ids at a time. ``company`` and
    ``period`` restrict the run and are filtered by the database.
    """
    lines = jdbc.jdbc_sharded_scan(spark, shards, table, partition_column="voucher_id", num_partitions=readers)
    kafka.kafka_write(publish_vouchers(lines, company, period), servers, topic)


def post_vouchers(spark: SparkSession, servers: str, vouchers: str, postings: str, folder: str, checkpoint: str,
                  quarantine: str) -> None:
    """Turn all new messages of topic ``vouchers`` into keyed postings in topic ``postings``.

    Undecodable messages go to ``quarantine`` with a reason, and what was read is recorded in
    ``folder``. The next run goes on from ``checkpoint``. A run that stops while it publishes
    sends that batch again; every posting names its origin, by which readers know the copies.
    """
    def publish(messages: DataFrame, batch_id: int) -> None:
        kafka.kafka_write(messages, servers, postings)

    source = kafka.kafka_stream(spark, servers, vouchers, {"startingOffsets": "earliest"})
    SL.run_voucher_postings(source, folder, checkpoint, quarantine, publish)
