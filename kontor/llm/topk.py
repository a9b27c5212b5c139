"""Exact top-k search by inner product with multi-resolution segment statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 16_384
ROW_BLOCK = 4_096
SEGMENTS = (4, 16)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations per segment, so that the inner product of two rows'
    statistics is never below the inner product of the rows.

    In a segment of n components that product is n times the product of means plus the
    product of what is left around them, which is at most n times the deviations'.
    """
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    columns = [np.sqrt(p.shape[1]) * f(p, axis=1) for p in parts for f in (np.mean, np.std)]
    return np.stack(columns, axis=1)


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                 k: int) -> Iterator[tuple[int, int, int]]:
    """(query id, row id, score) of the k best rows for each query, but for itself.

    Bounds from few segments come first, and finer ones only where those could still beat
    the k-th best score found among the most promising rows. Whole-number vectors.
    """
    limit = float(np.abs(queries).max()) * float(np.abs(rows).max()) * rows.shape[1]
    kind = np.float64 if limit < 2**52 else object
    exact_rows = rows.astype(kind)
    levels = [(segment_statistics(queries, s), segment_statistics(rows, s)) for s in SEGMENTS]
    slack = 1e-9 * limit + 1e-6
    for at in range(0, len(queries), 256):
        part = slice(at, at + 256)
        exact = queries[part].astype(kind)
        own = query_ids[part, None] == row_ids[None, :]
        bounds = levels[0][0][part] @ levels[0][1].T
        bounds[own] = -np.inf
        first = np.argpartition(-bounds, min(2 * k, len(rows)) - 1, axis=1)[:, :2 * k]
        tried = np.einsum("qd,qrd->qr", exact, exact_rows[first]) if kind is not object else np.array(
            [exact_rows[f] @ q for f, q in zip(first, exact)])
        tried = np.where(np.take_along_axis(own, first, 1), -np.inf, tried.astype(float))
        floor = np.sort(tried, axis=1)[:, -k] if tried.shape[1] >= k else np.full(len(exact), -np.inf)
        open_pairs = (bounds >= floor[:, None] - slack) & ~own
        for fine_queries, fine_rows in levels[1:]:
            columns = np.flatnonzero(open_pairs.any(axis=0))
            fine = fine_queries[part] @ fine_rows[columns].T
            open_pairs[:, columns] &= fine >= floor[:, None] - slack
        columns = np.flatnonzero(open_pairs.any(axis=0))
        scores = exact @ exact_rows[columns].T
        for q, (query_id, left) in enumerate(zip(query_ids[part], open_pairs[:, columns])):
            ids, values = row_ids[columns[left]], scores[q, left]
            if len(ids) > k:
                values_float = values.astype(float)
                enough = values_float >= np.partition(values_float, -k)[-k]
                ids, values = ids[enough], values[enough]
            best = np.lexsort((ids, -values.astype(float)))[:k]
            yield from ((int(query_id), int(ids[b]), int(values[b])) for b in best)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64, vec_id: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """The k rows with the highest inner product for each query: query_id, rank, vec_id, score.

    Components count as floor(scale * x). Ties go to the smaller id, and a query never
    finds its own id. Vectors that are null, empty, or hold null or non-finite components
    take no part; a query only meets vectors of its own length.

    Queries and rows are cut into blocks by hash and every pair of blocks is one group, so
    a task holds one block of each. Only the k best of a pair are shuffled again.
    """
    x = F.col(f"`{vector}`")
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * F.lit(float(scale))).cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    rows = (vectors.withColumn("is_query", is_query)
            .filter(F.col(f"`{vec_id}`").isNotNull() & x.isNotNull() & (F.size(x) > 0) & finite)
            .select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), "is_query", whole.alias("vector")))
    sizes = rows.agg(F.count("*"), F.count_if("is_query")).first()
    row_blocks, query_blocks = max(1, -(-sizes[0] // ROW_BLOCK)), max(1, -(-sizes[1] // QUERY_BLOCK))

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .select(F.size("vector").alias("width"), F.col("query_block").cast("int"),
                        F.col("row_block").cast("int"), "vec_id", "vector"))

    queries = dealt(rows.filter("is_query"), "query_block", query_blocks, "row_block", row_blocks)
    candidates = dealt(rows, "row_block", row_blocks, "query_block", query_blocks)
    group = ["width", "query_block", "row_block"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            q, r = (np.stack(t.column("vector").to_numpy()) for t in (left, right))
            found = list(search_block(q, left.column("vec_id").to_numpy(), r, right.column("vec_id").to_numpy(), k))
        query_id, row_id, score = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query_id, pa.int64()), "vec_id": pa.array(row_id, pa.int64()),
                         "score": pa.array(score, pa.int64())})

    found = queries.groupBy(*group).cogroup(candidates.groupBy(*group)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
