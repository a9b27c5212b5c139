"""Stage two of the ledger: a stored balance table kept current by a stream of postings.

The store is a folder. ``tables/batch_id=<n>`` holds the whole balance table as it stood
before batch n, written every ``TABLE_EVERY`` batches, and ``changes/batch_id=<n>`` holds
all rows, after batch n, of the accounts that the batch touched. The current table is each
account's rows from its latest batch since the last whole table. Both are split into
buckets of accounts, and a batch reads the buckets of its own accounts only.
``marks/batch_id=<n>`` holds the greatest sequence id after batch n and the number of
buckets.

A batch reads only what earlier batches wrote and overwrites its own folders, so a batch
that runs again after a stop changes nothing, and no batch reads more than ``TABLE_EVERY``
earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor import schemas as S
from kontor.operators import ledger as L
from kontor.operators import messages as M
from kontor.streaming.common import interval_start, path_exists, read_batches, run_batches, write_batch
from kontor.streaming.ledger import KEY, first_deliveries

TABLE_EVERY = 20
STORED = T.StructType([*S.BALANCE.fields, T.StructField("bucket", T.IntegerType())])


def with_buckets(rows: DataFrame, buckets: int) -> DataFrame:
    """Rows with the bucket of their account, by a hash of its key."""
    return rows.withColumn("bucket", F.pmod(F.xxhash64(*S.ACCOUNT_KEY), F.lit(buckets)).cast("int"))


def open_store(store: str, balances: DataFrame, buckets: int = 16) -> None:
    """Start a store from a balance table; a store that has one already is left as it is.

    ``buckets`` stays as it is for the life of the store. Choose it so that a bucket of the
    whole table is a file of about 128 MB.
    """
    spark = balances.sparkSession
    if not path_exists(spark, f"{store}/marks/batch_id=-1/_SUCCESS"):
        write_batch(with_buckets(L.latest_stored(balances), buckets), store, "tables", 0, by="bucket")
        last = F.coalesce(F.max("sequence_id"), F.lit(0)).alias("last_id")
        write_batch(balances.agg(last).withColumn("buckets", F.lit(buckets)), store, "marks", -1)


def table_after(spark: SparkSession, store: str, batch_id: int, buckets: list[int] | None = None) -> DataFrame:
    """The balance table after a batch, or the given buckets of it."""
    start = max(batch_id, 0) // TABLE_EVERY * TABLE_EVERY
    wanted = F.lit(True) if buckets is None else F.col("bucket").isin(buckets)
    table = spark.read.schema(STORED).parquet(f"{store}/tables/batch_id={start}").filter(wanted)
    changes = (read_batches(spark, store, "changes", STORED)
               .filter(F.col("batch_id").between(start, batch_id) & wanted))
    latest = changes.groupBy(*S.ACCOUNT_KEY).agg(F.max("batch_id").alias("batch_id"))
    return (table.join(latest, S.ACCOUNT_KEY, "left_anti").select(*S.BALANCE_COLUMNS)
            .unionByName(changes.join(latest, [*S.ACCOUNT_KEY, "batch_id"], "left_semi")
                         .select(*S.BALANCE_COLUMNS)))


def current_balances(spark: SparkSession, store: str) -> DataFrame:
    """The balance table after the latest batch."""
    last = read_batches(spark, store, "changes", S.BALANCE).agg(F.max("batch_id")).first()[0]
    return table_after(spark, store, -1 if last is None else last)


def read_changes(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    """All rows, after a batch, of the accounts that it touched."""
    return spark.read.schema(STORED).parquet(f"{store}/changes/batch_id={batch_id}").select(*S.BALANCE_COLUMNS)


def _fresh_postings(batch: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Messages (as ``message``) whose posting was not seen before, by the voucher item it
    comes from or else by the message's place."""
    named = M.posting_identity(batch).select(F.struct(*batch.columns).alias("message"), "posting.*")
    return first_deliveries(named, out, batch_id, M.ORIGIN)


def _land_movements(spark: SparkSession, batch: DataFrame, out: str, batch_id: int, chart: DataFrame,
                    as_of: int) -> DataFrame:
    """Decode a batch of posting messages, write what cannot be decoded or posted with its
    reason, and return the batch's movements."""
    fresh = _fresh_postings(batch, out, batch_id)
    decoded = M.decode_postings(fresh.select("message.*")).persist()
    write_batch(decoded.filter("reason IS NOT NULL").select(*KEY, "value", "reason"), out, "rejects", batch_id)
    # Stored and read again, which also keeps later plans free of the decoding.
    write_batch(L.period_movements(decoded.filter("reason IS NULL")), out, "movements", batch_id)
    decoded.unpersist()
    fresh.unpersist()
    movements = spark.read.schema(S.MOVEMENT).parquet(f"{out}/movements/batch_id={batch_id}")
    write_batch(L.movement_rejects(movements, chart, as_of), out, "rejected_movements", batch_id)
    return movements


def keep_balances(stream: DataFrame, store: str, subjects: DataFrame, as_of: int, checkpoint: str,
                  publish: Callable[[DataFrame, int], None] | None = None, **trigger):
    """Apply every batch of posting messages to the balance table in ``store``.

    ``stream`` has topic, partition, offset and value. Undecodable messages go to
    ``store/rejects`` and movements that cannot be posted to ``store/rejected_movements``,
    each with a reason. ``publish(rows, batch_id)`` may send the changed rows elsewhere,
    for example to database shards; rows are whole, so writing them by key twice does no
    harm. Source offsets are committed after all of these writes. ``trigger`` is passed on
    to ``run_batches``: by default the job ends when the stream has no more messages.
    """
    chart = L.chart_rows(subjects)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = subjects.sparkSession  # a batch's own session plans without adaptive execution
        movements = _land_movements(spark, batch, store, batch_id, chart, as_of)
        mark = spark.read.parquet(f"{store}/marks/batch_id={batch_id - 1}").first()
        if batch_id and batch_id % TABLE_EVERY == 0:
            whole = table_after(spark, store, batch_id - 1)
            write_batch(with_buckets(whole, mark.buckets), store, "tables", batch_id, by="bucket")
        accepted = L.accepted_movements(movements, chart, as_of).select(*S.MOVEMENT_KEY, *S.MOVEMENT_COLUMNS)
        touched = [r[0] for r in with_buckets(accepted, mark.buckets).select("bucket").distinct().collect()]
        changed = L.restate_accounts(table_after(spark, store, batch_id - 1, touched), accepted, chart, as_of, mark.last_id)
        write_batch(with_buckets(changed, mark.buckets), store, "changes", batch_id, by="bucket")
        last = read_changes(spark, store, batch_id).agg(F.max("sequence_id")).first()[0]
        write_batch(spark.createDataFrame([(max(last or 0, mark.last_id), mark.buckets)], "last_id long, buckets int"),
                    store, "marks", batch_id)
        if publish is not None:
            publish(read_changes(spark, store, batch_id), batch_id)

    return run_batches(stream, step, checkpoint, **trigger)


# ------------------------------------------------------------------ increments

def keep_deltas(stream: DataFrame, out: str, subjects: DataFrame, as_of: int, checkpoint: str,
                publish: Callable[[DataFrame, int], None] | None = None, **trigger):
    """Store the increments that every batch of posting messages makes to monthly balances,
    under ``out/deltas``, without reading the balance table.

    Rejects are written as in ``keep_balances``. ``publish(deltas, batch_id)`` may add them
    to balances kept elsewhere; a batch that runs again publishes the same increments under
    the same number, so that a receiver can leave out numbers that it has seen.
    """
    chart = L.chart_rows(subjects)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = subjects.sparkSession
        movements = _land_movements(spark, batch, out, batch_id, chart, as_of)
        accepted = L.accepted_movements(movements, chart, as_of).select(*S.MOVEMENT_KEY, *S.MOVEMENT_COLUMNS)
        write_batch(L.balance_deltas(accepted, as_of), out, "deltas", batch_id)
        if publish is not None:
            publish(spark.read.schema(S.DELTA).parquet(f"{out}/deltas/batch_id={batch_id}"), batch_id)

    return run_batches(stream, step, checkpoint, **trigger)


def stored_deltas(spark: SparkSession, out: str) -> DataFrame:
    """The increments of all batches together, one row per account and month."""
    return L.merge_deltas(read_batches(spark, out, "deltas", S.DELTA))


# ------------------------------------------------------------------ movements by time

TIMED_MOVEMENT = T.StructType([T.StructField("batch_start", T.TimestampType()), *S.MOVEMENT.fields])


def run_timed_movements(stream: DataFrame, out: str, checkpoint: str, seconds: float = 1.0) -> None:
    """Land the movements of every interval of message time under ``out/movements``, and
    undecodable messages under ``out/rejects``."""
    def step(batch: DataFrame, batch_id: int) -> None:
        fresh = _fresh_postings(batch, out, batch_id)
        decoded = M.decode_postings(fresh.select("message.*"), keep=(*KEY, "timestamp")).persist()
        write_batch(decoded.filter("reason IS NOT NULL").select(*KEY, "value", "reason"), out, "rejects", batch_id)
        timed = decoded.filter("reason IS NULL").withColumn("batch_start", interval_start("timestamp", seconds))
        write_batch(_timed_sums(timed), out, "movements", batch_id)
        decoded.unpersist()
        fresh.unpersist()

    run_batches(stream, step, checkpoint)


def _timed_sums(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("batch_start", *S.MOVEMENT_KEY)
            .agg(*[F.sum(c).cast(t).alias(c) for c, t in S.MOVEMENT_MEASURES]))


def timed_movements(spark: SparkSession, out: str) -> DataFrame:
    """All landed movements, summed per interval, company, period and code."""
    return _timed_sums(read_batches(spark, out, "movements", TIMED_MOVEMENT))
