"""JDBC sources and sinks: parallel range reads, batched appends, sharded routing and
set-based keyed increments.

Spark's JDBC writer can only insert. Keyed ``col = col + delta`` updates are staged
with Spark into a table named after the batch, then applied by one set-based
``UPDATE ... FROM``-style statement and a batch marker inside a single database
transaction, so a replayed batch is a no-op.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Database:
    """Connection settings of one database (one shard)."""
    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    companies: tuple[int, ...] | None = None   # companies routed here; None = all

    def props(self) -> dict[str, str]:
        return dict(self.properties)


def jdbc_scan(spark: SparkSession, db: Database, table: str, partition_column: str | None = None,
              num_partitions: int = 8, bounds: tuple[int, int] | None = None,
              predicates: Sequence[str] | None = None) -> DataFrame:
    """Read a table in parallel key ranges (or by explicit predicates).

    Without a partition column Spark reads with one task; with one, bounds come from
    ``bounds`` or from a ``MIN/MAX`` query pushed to the database. Every row falls in
    exactly one range: Spark's first and last ranges are open-ended.
    """
    if predicates:
        return spark.read.jdbc(db.url, table, predicates=list(predicates), properties=db.props())
    if partition_column is None:
        return spark.read.jdbc(db.url, table, properties=db.props())
    if bounds is None:
        mm = (spark.read.format("jdbc").options(url=db.url, **db.props())
              .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                               f"FROM {table}")
              .load().collect()[0])
        lo, hi = mm[0], mm[1]
        if lo is None:
            return spark.read.jdbc(db.url, table, properties=db.props())
        bounds = (int(lo), int(hi) + 1)
    return spark.read.jdbc(db.url, table, column=partition_column, lowerBound=bounds[0],
                           upperBound=bounds[1], numPartitions=num_partitions,
                           properties=db.props())


def jdbc_sharded_scan(spark: SparkSession, shards: Sequence[Database], table: str,
                      **scan_options) -> DataFrame:
    """The same table from several databases as one DataFrame."""
    frames = [jdbc_scan(spark, db, table, **scan_options) for db in shards]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def jdbc_append(df: DataFrame, db: Database, table: str,
                column_types: Mapping[str, str] | None = None, batch_size: int = 1000,
                writers: int | None = None) -> None:
    """Batched insert; creates the table with the declared column types if needed."""
    if writers:
        df = df.repartition(writers)
    w = df.write.mode("append").option("batchsize", str(batch_size))
    if column_types:
        w = w.option("createTableColumnTypes",
                     ", ".join(f"{c} {t}" for c, t in column_types.items()))
    w.jdbc(db.url, table, properties=db.props())


def route_to_shards(df: DataFrame, shards: Sequence[Database], key: str = "company_id"
                    ) -> list[tuple[Database, DataFrame]]:
    """Split a batch by the companies each shard holds; unrouted shards get all rows."""
    routed = []
    for db in shards:
        part = df if db.companies is None else df.filter(F.col(key).isin(list(db.companies)))
        routed.append((db, part))
    return routed


def jdbc_sharded_write(df: DataFrame, shards: Sequence[Database], table: str,
                       key: str = "company_id", **append_options) -> None:
    """Append each shard's companies to that shard only."""
    for db, part in route_to_shards(df, shards, key):
        jdbc_append(part, db, table, **append_options)


def increment_statement(table: str, staging: str, keys: Sequence[str],
                        measures: Sequence[str]) -> str:
    """A set-based ``col = col + delta`` update from a staging table (portable SQL)."""
    match = " AND ".join(f"s.{k} = {table}.{k}" for k in keys)
    sets = ", ".join(
        f"{m} = COALESCE({m}, 0) + COALESCE((SELECT s.{m} FROM {staging} s WHERE {match}), 0)"
        for m in measures)
    exists = f"EXISTS (SELECT 1 FROM {staging} s WHERE {match})"
    return f"UPDATE {table} SET {sets} WHERE {exists}"


def jdbc_increment(spark: SparkSession, deltas: DataFrame, db: Database, table: str,
                   keys: Sequence[str], measures: Sequence[str], batch_id: int,
                   marker_table: str = "applied_batches") -> bool:
    """Apply keyed increments once per ``batch_id``.

    The deltas are appended by Spark to ``<table>_delta_<batch_id>``; then one JVM-side
    JDBC transaction checks the marker table, runs the set-based update and records
    the batch. Returns False when the batch was already applied.
    """
    staging = f"{table}_delta_{batch_id}"
    deltas.select(*keys, *measures).write.mode("overwrite").jdbc(db.url, staging,
                                                                 properties=db.props())
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in db.props().items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(db.url, props)
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        try:
            st.executeUpdate(f"CREATE TABLE {marker_table} (table_name VARCHAR(128), batch_id BIGINT)")
        except Exception:
            conn.rollback()
        rs = st.executeQuery(f"SELECT COUNT(*) FROM {marker_table} "
                             f"WHERE table_name = '{table}' AND batch_id = {int(batch_id)}")
        rs.next()
        if rs.getLong(1) > 0:
            conn.rollback()
            return False
        st.executeUpdate(increment_statement(table, staging, keys, measures))
        st.executeUpdate(f"INSERT INTO {marker_table} VALUES ('{table}', {int(batch_id)})")
        conn.commit()
        return True
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
