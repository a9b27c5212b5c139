"""Whitening of embeddings, fitted on distinct vectors with a weight for their copies."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.session import work_dir

MAX_COMPONENT = 1e10
# Shares of the total variance below this are rounding errors.
LEAST_SHARE = 1e-12

RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def weighted_sums(rows: DataFrame, column: str, kind: str, of_batch) -> np.ndarray:
    """Sums over all rows of what ``of_batch(matrix, weights)`` returns for a batch, by place.

    Every task sends one sum per place, and the driver gets as many numbers as there are places.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_batch(_matrix(batch, column), batch.column("weight").to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"place": pa.array(np.arange(len(total))), "value": pa.array(total)})

    found = (rows.select(column, "weight").mapInArrow(sums, f"place long, value {kind}")
             .groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect())
    return np.array([r["value"] for r in found])


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Whole numbers minus their mean ``sums / n``, rounded once."""
    return (x - sums // n).astype(float) - (sums % n) / n


def covariance(rows: DataFrame, column: str, n: int, centre) -> np.ndarray:
    """The weighted covariance of vectors, centred before they are multiplied, with divisor n."""
    def products(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        c = centre(x)
        return ((c * weights[:, None]).T @ c).ravel()

    flat = weighted_sums(rows, column, "double", products) / n
    side = int(len(flat) ** 0.5)
    return flat.reshape(side, side)


def whole_numbers(vector: Column, scale: float, offset: int) -> tuple[Column, Column]:
    """Whether a vector can be used, and floor(scale * component) + offset for its components."""
    usable = F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) <= MAX_COMPONENT)), F.lit(False))
    return usable, F.transform(
        vector, lambda v: F.try_add(F.floor(v.cast("double") * F.lit(float(scale))), F.lit(offset).cast("long")))


def whiten(vectors: DataFrame, components: int = 16, count_copies: bool = False, scale: float = 64,
           offset: int = 1_000_000, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The leading whitened components of every vector, one row each: vec_id, component (from 1,
    by falling variance), n, deviation, whitened, explained and identity_error.

    Components of a vector become whole numbers x first, so that equal vectors are equal in
    every bit. The fit takes each distinct vector once, or as often as it occurs with
    ``count_copies``; n is the weight of all. Each distinct vector is whitened once and joined
    to its copies. ``deviation`` is the sum of (n * x - sum of x)^2 over the dimensions, or null
    where a long cannot hold it; ``explained`` the component's share of the variance, and
    ``identity_error`` how far the covariance of the result is from the identity.

    Vectors that are null, empty, or hold null or non-finite components or ones beyond 10^10 take
    no part. Vectors of different lengths are fitted apart. Components without variance have no
    rows, so a single distinct vector has none. Repeated rows get the same values each.
    """
    spark = vectors.sparkSession
    usable, x = whole_numbers(F.col(f"`{vector}`"), scale, offset)
    rows = (vectors.filter(usable).select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), x.alias("x"))
            .withColumn("hash", F.xxhash64("x")))
    path = work_dir(spark, "distinct-vectors")
    weight = F.count("*") if count_copies else F.lit(1).cast("long")
    rows.groupBy("hash", "x").agg(weight.alias("weight")).write.parquet(path)
    distinct = spark.read.parquet(path)
    widths = [r[0] for r in distinct.select(F.size("x")).distinct().collect()]
    results = [_whiten_width(rows.filter(F.size("x") == w), distinct.filter(F.size("x") == w), components)
               for w in sorted(widths)]
    return functools.reduce(DataFrame.unionByName, results) if results else spark.createDataFrame([], RESULT)


def _whiten_width(rows: DataFrame, distinct: DataFrame, components: int) -> DataFrame:
    """``whiten`` for vectors of one length."""
    spark = rows.sparkSession
    n = distinct.agg(F.sum("weight")).first()[0]
    sums = weighted_sums(distinct, "x", "long", lambda x, w: (x * w[:, None]).sum(axis=0))
    values, directions = np.linalg.eigh(covariance(distinct, "x", n, lambda x: centred(x, n, sums)))
    explained = values / (values.sum() or 1)
    order = [at for at in np.argsort(-values)[:components] if explained[at] > LEAST_SHARE]
    project = directions[:, order] / np.sqrt(values[order])

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def whitened(column: pa.Array) -> pa.Array:
        x = column.flatten().to_numpy().reshape(len(column), -1)
        c = centred(x, n, sums)
        parts = n * x - sums  # wraps around only where the deviation is too large anyway
        fits = (c * c).sum(axis=1) * float(n) ** 2 < 2.0**63
        ends = pa.array(np.arange(len(column) + 1) * len(order), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array((parts * parts).sum(axis=1), pa.int64(), mask=~fits),
             pa.ListArray.from_arrays(ends, (c @ project).ravel())], ["deviation", "whitened"])

    path = work_dir(spark, "whitened-vectors")
    distinct.withColumn("w", whitened("x")).select("hash", "x", "weight", "w.*").write.parquet(path)
    stored = spark.read.parquet(path)
    if not order:
        return spark.createDataFrame([], RESULT)
    means = weighted_sums(stored, "whitened", "double", lambda y, w: (y * w[:, None]).sum(axis=0)) / n
    error = np.abs(covariance(stored, "whitened", n, lambda y: y - means) - np.eye(len(order))).max()
    shares = F.array(*[F.lit(float(explained[at])) for at in order])
    return (rows.join(stored, ["hash", "x"])
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(float(error)).alias("identity_error")))
