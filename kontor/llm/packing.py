"""Packing token sequences: sum-of-squares placement of document pieces."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.tokens import encoder
from kontor.session import work_dir

END_OF_TEXT = 0
PIECES_PER_TASK = 100_000


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, doc_id: str = "doc_id",
               text: str = "text") -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32.

    A document's ids are those of its whole text and one closing id 0; a null text is
    empty. A document longer than ``capacity`` is cut into full pieces, the first of
    which takes what is left over. ``tokenizer`` is a path that every executor can open.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for at, body in enumerate(batch["text"]):
                ids = np.append(encode(body or ""), np.uint32(END_OF_TEXT)).astype("<u4")
                first = len(ids) % capacity or capacity
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((at, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            at, piece, start, length, crc = zip(*rows) if rows else ((),) * 5
            yield pd.DataFrame({"doc_id": batch["doc_id"].take(at).array, "piece": piece,
                                "start": start, "length": length, "ids_crc32": crc})

    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInPandas(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


class SumOfSquares:
    """Places lengths one by one into sequences of ``capacity`` tokens.

    ``open[g]`` counts the open sequences with ``g`` free tokens. Each length goes where
    the sum of squared counts becomes smallest; ties go to the smallest gap. State is one
    entry per open sequence.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.open = np.zeros(capacity + 1, np.int64)
        self.members: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it that ``length`` tokens get."""
        counts, capacity = self.open, self.capacity
        gaps = length + np.flatnonzero(counts[length:capacity])
        fresh = 2 * counts[capacity - length] + 1 if length < capacity else 0
        gap = capacity
        if len(gaps):
            after = np.where(gaps > length, 2 * counts[gaps - length] + 1, 0)
            change = after - 2 * counts[gaps] + 1
            best = int(change.argmin())
            if change[best] <= fresh:
                gap = int(gaps[best])
        if gap == capacity:
            sequence = self.sequences
            self.sequences += 1
        else:
            sequence = self.members[gap].pop()
            counts[gap] -= 1
        if gap > length:
            self.members[gap - length].append(sequence)
            counts[gap - length] += 1
        return sequence, capacity - gap


def pack_pieces(pieces: DataFrame, capacity: int = 2048,
                pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Pieces are dealt by hash to tasks of about ``pieces_per_task``; each task places its
    own, longest first, so a task leaves only a few sequences unfilled. Pieces of one
    document may lie in different sequences. A rerun gives the same places.
    """
    tasks = max(1, -(-pieces.count() // pieces_per_task))
    dealt = pieces.repartition(tasks, "doc_id", "piece", "ids_crc32")
    ordered = dealt.sortWithinPartitions(F.col("length").desc(), "doc_id", "piece", "ids_crc32")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        packer, base = SumOfSquares(capacity), TaskContext.get().partitionId() << 40
        for batch in batches:
            places = [packer.place(n) for n in batch["length"]]
            yield batch.assign(sequence_id=[base + s for s, _ in places],
                               offset=[o for _, o in places])

    return ordered.mapInPandas(
        place, f"{_ddl(pieces)}, sequence_id long, offset long")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Cut every document into pieces and pack them; see ``cut_pieces`` and ``pack_pieces``.

    The pieces are written to the shared work folder once, so texts are encoded once and
    a lost executor costs a read of lengths only. Repeated rows are packed each.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "pieces")
    cut_pieces(docs, tokenizer, capacity, doc_id, text).write.parquet(path)
    return pack_pieces(spark.read.parquet(path), capacity)
