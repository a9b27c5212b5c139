"""Mixing sources to target weights by balanced (cube-method) sampling."""

from __future__ import annotations

import random
from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.session import work_dir

WORD_GAP = "[\\x20\\x09-\\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_REPEATS = 2.0
UNITS_PER_BLOCK = 5000
LANDING_UNITS = 12


def count_words(text: str) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    words = F.array_remove(F.split(F.col(text), WORD_GAP), "")
    return F.coalesce(F.size(words), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn and split ``share``
    of all sizes by weight. A target stops at ``max_repeats`` times its source's size and
    what is over goes to the others by weight. That is one common level per unit of
    weight: sources whose size is small for their weight fill up first, so the level
    follows from running sums in that order.
    """
    # One line per source passes through these windows, never the documents.
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    fill = Window.orderBy(F.col("ratio"), F.col("place"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes.withColumn("place", F.row_number().over(by_name) - 1)
              .withColumn("weight", F.get(cycle, F.pmod("place", F.lit(len(weights))).cast("int")))
              .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
              .withColumn("ratio", F.col("most") / F.col("weight"))
              .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share))))
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = (ranked
              .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                          / F.sum("weight").over(after))
              .withColumn("stays", F.col("level") <= F.col("ratio")))
    # The first source that does not fill up sets the level of itself and all later ones.
    level = F.min(F.when(F.col("stays"), F.struct("ratio", "place", "level"))).over(everything)
    return (levels.withColumn("common", level["level"])
            .withColumn("target", F.coalesce(
                F.least("most", F.col("common") * F.col("weight")), F.col("most")))
            .select("source", "source_size", "target"))


class CubeFlight:
    """Moves inclusion probabilities to 0 or 1 while keeping two totals fixed.

    At most three units are undecided at a time. Their probabilities move along the
    vector that changes neither the expected number of documents nor the expected number
    of words, until one of them is decided. The last ``landing`` units stay out of the
    flight and help to land the two that it cannot decide.
    """

    def __init__(self, seed: str, landing: int = 0) -> None:
        self.random = random.Random(seed)
        self.landing = landing
        self.held: deque[list] = deque()
        self.waiting: list[list] = []

    def add(self, key, size: float, probability: float) -> Iterator[tuple]:
        """Take one unit in; yields (key, chosen) for each unit this decides."""
        if not 1e-9 < probability < 1 - 1e-9:
            yield key, probability > 0.5
            return
        self.held.append([key, size, probability])
        if len(self.held) > self.landing:
            self.waiting.append(self.held.popleft())
        while len(self.waiting) == 3:
            yield from self._move()

    def _move(self) -> Iterator[tuple]:
        units = self.waiting
        a, b, c = (u[1] for u in units)
        way = [c - b, a - c, b - a] if a != b or b != c else [1.0, -1.0, 0.0]
        up = min(((1 - u[2]) / w if w > 0 else -u[2] / w) for u, w in zip(units, way) if w)
        down = min((u[2] / w if w > 0 else (u[2] - 1) / w) for u, w in zip(units, way) if w)
        step = up if self.random.random() * (up + down) < down else -down
        for unit, w in zip(units, way):
            unit[2] += step * w
        self.waiting = []
        for unit in units:
            if 1e-9 < unit[2] < 1 - 1e-9:
                self.waiting.append(unit)
            else:
                yield unit[0], unit[2] > 0.5

    def land(self) -> Iterator[tuple]:
        """Decide all units left by the choice that misses the expected words least; a
        document too many or too few counts as one word."""
        units = [*self.waiting, *self.held]
        sizes = np.array([u[1] for u in units])
        chances = np.array([u[2] for u in units])
        choices = np.arange(2 ** len(units))[:, None] >> np.arange(len(units)) & 1
        missed = (np.abs(choices @ sizes - chances @ sizes)
                  + np.abs(choices.sum(axis=1) - chances.sum()))
        for unit, chosen in zip(units, choices[missed.argmin()]):
            yield unit[0], bool(chosen)


def balanced_sample(units: DataFrame, key: Sequence[str], seed: int = 0,
                    units_per_block: int = UNITS_PER_BLOCK) -> DataFrame:
    """Adds ``chosen`` to units with columns ``stratum``, ``amount`` and ``probability``.

    Each stratum is sampled on its own. Its units are dealt by hash of the ``key`` columns
    to blocks, and each block decides all but two of its units. Those go to the next round
    with fewer blocks, until one block per stratum is left, which lands them. A block holds
    a few units in memory at a time, and each round is written to the shared work folder.
    Other columns pass through.
    """
    spark = units.sparkSession
    undecided, rounds, done = units, 0, None
    largest = units.groupBy("stratum").count().agg(F.max("count")).first()[0] or 0
    while True:
        blocks = max(1, -(-largest // units_per_block))
        path = work_dir(spark, "balanced-sample")
        _flight(undecided, key, blocks, f"{seed}/{rounds}", blocks == 1).write.parquet(path)
        flown = spark.read.parquet(path)
        decided = flown.filter("chosen is not null")
        done = decided if done is None else done.unionByName(decided)
        if blocks == 1:
            return done
        undecided = flown.filter("chosen is null").drop("chosen")
        largest, rounds = 2 * blocks, rounds + 1


def _flight(units: DataFrame, key: Sequence[str], blocks: int, seed: str, last: bool) -> DataFrame:
    names = units.columns
    stratum_at, amount_at, chance_at = map(names.index, ("stratum", "amount", "probability"))

    def fly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flight, at, schema = None, None, None
        out: list[tuple] = []

        def close() -> None:
            if flight and last:
                out.extend((*row, chosen) for row, chosen in flight.land())
            elif flight:
                out.extend((*row[:chance_at], p, *row[chance_at + 1:], None)
                           for row, _, p in flight.waiting)

        def decided() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * len(schema)
            out.clear()
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema)

        for batch in batches:
            schema = pa.schema([batch.schema.field(n) for n in names]
                               + [pa.field("chosen", pa.bool_())])
            for *row, block in zip(*[batch.column(c).to_pylist() for c in (*names, "block")]):
                if flight is None or (row[stratum_at], block) != at:
                    close()
                    at = (row[stratum_at], block)
                    flight = CubeFlight(f"{seed}/{at!r}", LANDING_UNITS if last else 0)
                out.extend((*r, chosen) for r, chosen in
                           flight.add(tuple(row), row[amount_at], row[chance_at]))
            yield decided()
        if schema is not None:
            close()
            yield decided()

    draw = F.xxhash64(*key, F.lit(seed))
    dealt = units.withColumn("draw", draw).withColumn("block", F.pmod("draw", F.lit(blocks)))
    ordered = (dealt.repartition("stratum", "block")
               .sortWithinPartitions("stratum", "block", "draw", *key))
    return ordered.mapInArrow(fly, T.StructType([
        *units.schema.fields, T.StructField("chosen", T.BooleanType())]))


def mix_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
             max_repeats: float = MAX_REPEATS, doc_id: str = "doc_id", text: str = "text",
             source: str = "source", seed: int = 0) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size (words), n_rows,
    source_size, target and copies.

    A source whose target is r times its size takes each of its documents floor(r) times
    and a balanced sample of them once more, with probability r - floor(r). Rows equal in
    id, source and size are one line here, with their number in ``n_rows``, and share a
    decision. Texts that are null or hold no words need no balancing and get floor(r)
    copies. An empty table gives an empty plan.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "mix-sizes")
    (docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{source}`").alias("source"),
                 count_words(f"`{text}`").alias("size"))
     .groupBy("doc_id", "source", "size").agg(F.count("*").alias("n_rows"))
     .write.parquet(path))
    lines = spark.read.parquet(path)
    sizes = lines.groupBy("source").agg(F.sum(F.col("size") * F.col("n_rows")).alias("source_size"))
    targets = source_targets(sizes, weights, share, max_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (lines.join(targets.withColumnRenamed("source", "stratum"),
                          F.col("source").eqNullSafe(F.col("stratum")))
               .withColumn("whole", F.floor(rate + 1e-12))
               .withColumn("amount", (F.col("size") * F.col("n_rows")).cast("double"))
               .withColumn("probability", F.when(F.col("size") > 0, F.greatest(
                   rate - F.col("whole"), F.lit(0.0))).otherwise(0.0)))
    sample = balanced_sample(planned, ["doc_id", "size"], seed)
    return sample.select("doc_id", "source", "size", "n_rows", "source_size", "target",
                         (F.col("whole") + F.col("chosen").cast("long")).alias("copies"))


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  source: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes them."""
    plan = mix_plan(docs, doc_id=doc_id, text=text, source=source, **options)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(f"`{doc_id}`").alias("its_id"), F.col(f"`{source}`").alias("its_source"),
                       count_words(f"`{text}`").alias("its_size"))
    taken = rows.join(plan.filter("copies > 0"), F.col("its_id").eqNullSafe(F.col("doc_id"))
                      & F.col("its_source").eqNullSafe(F.col("source"))
                      & (F.col("its_size") == F.col("size")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
