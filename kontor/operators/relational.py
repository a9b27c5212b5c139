"""Relational building blocks: renames, schema conformance, routing, sampling, top-n."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def camel_name(name: str) -> str:
    """``snake_case`` to ``camelCase``; a name without ``_`` is kept exactly."""
    if "_" not in name:
        return name
    first, *rest = name.split("_")
    return first + "".join(p[:1].upper() + p[1:] for p in rest)


def camelize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to camelCase in one projection, order unchanged."""
    return df.toDF(*[camel_name(c) for c in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by an explicit mapping; other columns keep name, position and type."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.withColumnsRenamed(dict(mapping))


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match columns to a declared record type by name; extras are dropped.

    Types become the declared ones; a column the record needs but ``df`` lacks is an
    error.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for {schema.simpleString()}: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def conform_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give columns the declared names and types by position."""
    if len(df.columns) != len(schema.fields):
        raise ValueError("column count differs from the record type")
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name)
                       for c, f in zip(df.columns, schema.fields)])


def format_rows(df: DataFrame, template: str, cols: Sequence[str], out: str = "text") -> DataFrame:
    """Render each row through a ``format_string`` template."""
    return df.withColumn(out, F.format_string(template, *[F.col(c) for c in cols]))


def fields_map(mapping: Mapping[str, str]) -> Column:
    """A string-to-string map of display names to column values."""
    parts: list[Column] = []
    for key, col in mapping.items():
        parts += [F.lit(key), F.col(col).cast("string")]
    return F.create_map(*parts)


def route_by_key(df: DataFrame, key: str, buckets: int, out: str = "bucket") -> DataFrame:
    """Writer bucket per row: ``pmod`` for integer keys, a non-negative hash otherwise.

    Rows with the same key always share a bucket.
    """
    dtype = df.schema[key].dataType
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        bucket = F.pmod(F.col(key), F.lit(buckets))
    else:
        bucket = F.pmod(F.hash(F.col(key)), F.lit(buckets))
    return df.withColumn(out, bucket.cast("int"))


def seeded_sample(df: DataFrame, k: int, seed: int, key_cols: Sequence[str] | None = None) -> DataFrame:
    """Exactly ``min(k, rows)`` distinct rows, chosen by a seeded hash of each row.

    Every row has the same chance; the choice depends only on seed and content, not
    on partitioning. Spark plans this as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition, so no partition is collected whole.
    """
    cols = list(key_cols or df.columns)
    order = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (df.withColumn("_draw", order)
            .orderBy("_draw", *cols).limit(k).drop("_draw"))


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def duplicate_keys(df: DataFrame, keys: Sequence[str], out: str = "copies") -> DataFrame:
    """Keys occurring in more than one row, with their number of rows."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
            .filter(F.col(out) > 1))


def dates_from_periods(df: DataFrame, id_col: str, columns: Mapping[str, str]) -> DataFrame:
    """Read integer year, period or day columns as dates (see ``period_to_date``)."""
    from kontor.functions.periods import period_to_date
    return df.select(id_col, *[period_to_date(src).alias(dst) for dst, src in columns.items()])
