"""Ranked lexical search that scores every distinct bag of words once."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.session import work_dir

# A term is a run of ASCII letters and digits and of characters beyond ASCII.
TERM_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LENGTH_WEIGHT = 75
ITEMS_PER_BLOCK = 256
PRODUCTS_PER_STEP = 8_000_000


def text_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in a row, and for each the place of its text. Only A-Z are
    lower-cased; a null text has none."""
    lists = pc.split_pattern_regex(pc.fill_null(pc.ascii_lower(texts), ""), TERM_GAP)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    flat = lists.flatten()
    filled = pc.not_equal(flat, "")
    owner = np.repeat(np.arange(len(texts)), counts)[filled.to_numpy(zero_copy_only=False)]
    return flat.filter(filled), owner


def term_bags(docs: DataFrame, vocabulary: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_terms, and the bag of each document restricted to a vocabulary: ``terms``,
    the places of its terms there in rising order, and ``counts``, how often each occurs."""
    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary, pa.string())
        for batch in batches:
            terms, owner = text_terms(batch.column("text"))
            at = pc.fill_null(pc.index_in(terms, known), -1).to_numpy(zero_copy_only=False)
            keys, counts = np.unique((owner * (len(known) + 1) + at)[at >= 0], return_counts=True)
            ends = pa.array(np.searchsorted(keys, np.arange(batch.num_rows + 1) * (len(known) + 1)), pa.int32())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_terms": pa.array(np.bincount(owner, minlength=batch.num_rows), pa.int64()),
                "terms": pa.ListArray.from_arrays(ends, pa.array(keys % (len(known) + 1), pa.int32())),
                "counts": pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))})

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(bags, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def document_frequencies(bags: DataFrame, n_terms: int) -> np.ndarray:
    """The number of documents that hold each term of the vocabulary."""
    found = bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    out = np.zeros(n_terms, np.int64)
    out[[r["term"] for r in found]] = [r["count"] for r in found]
    return out


def bag_classes(bags: DataFrame, length: Column, k: int) -> DataFrame:
    """One row per distinct bag and length class ``m``, with the k smallest doc_ids that have it.

    Rows meet by a hash of the bag and are one class only where the bags are equal. A task
    passes on no more than k rows of a class, so a text with very many copies costs little.
    """
    key = ["hash", "terms", "counts", "m"]
    keyed = (bags.filter((F.size("terms") > 0) & F.col("doc_id").isNotNull()).withColumn("m", length)
             .select(F.xxhash64("terms", "counts", "m").alias("hash"), "terms", "counts", "m", "doc_id"))
    first = F.row_number().over(Window.partitionBy(*key).orderBy("doc_id"))
    return (keyed.withColumn("place", first).filter(F.col("place") <= k)
            .groupBy(*key).agg(F.sort_array(F.collect_list("doc_id")).alias("members")).drop("hash"))


def best_classes(classes: DataFrame, weights: np.ndarray, uses: list[np.ndarray], k: int) -> DataFrame:
    """The k best classes for each item in every task: item, score, members.

    ``weights`` holds a weight per term and ``uses`` the terms of each item, repeats
    included. All numbers are whole. Of equal scores the class with the smallest member leads.
    """
    factors = np.stack([np.bincount(terms, minlength=len(weights)) * weights for terms in uses], axis=1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in uses]
        for batch in batches:
            terms, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            sizes = pc.list_value_length(batch.column("terms")).to_numpy().astype(np.int64)
            ends = np.cumsum(sizes)
            m = np.repeat(batch.column("m").to_numpy(), sizes)
            impact = 1_000_000_000 * counts // (1000 * counts + 8 * m)
            members = batch.column("members").to_pylist()
            at = 0
            while at < len(sizes):
                start = ends[at] - sizes[at]
                to = max(at + 1, int(np.searchsorted(ends, start + PRODUCTS_PER_STEP // len(uses), "right")))
                part = slice(start, ends[to - 1])
                scores = np.add.reduceat(impact[part, None] * factors[terms[part]], ends[at:to] - sizes[at:to] - start)
                _keep_best(best, scores, members[at:to], k)
                at = to
        rows = [(item, *found) for item, kept in enumerate(best) for found in kept]
        item, value, members = zip(*rows) if rows else ((),) * 3
        yield pa.record_batch({"item": pa.array(item, pa.int32()), "score": pa.array(value, pa.int64()),
                               "members": pa.array(members, pa.list_(pa.int64()))})

    return classes.mapInArrow(score, "item int, score long, members array<long>")


def _keep_best(best: list[list[tuple]], scores: np.ndarray, members: list[list[int]], k: int) -> None:
    """Merge the best classes among new ones into the k best so far of every item."""
    floors = np.array([max(1, kept[-1][0]) if len(kept) == k else 1 for kept in best])
    for item in np.flatnonzero(scores.max(axis=0) >= floors):
        column = scores[:, item]
        able = np.flatnonzero(column >= floors[item])
        if len(able) > k:
            able = able[column[able] >= np.partition(column[able], -k)[-k]]
        merged = [*best[item], *((int(column[c]), members[c]) for c in able)]
        best[item] = sorted(merged, key=lambda x: (-x[0], x[1][0]))[:k]


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The k best documents for each item: item_id, rank (from 1), doc_id, score.

    Rare terms weigh more, further occurrences of a term count less and less, and long
    documents need more of them. Only scores above 0 count, and equal ones rank by rising
    doc_id. Items are read in blocks; for each block every document is reduced to its bag
    of the block's terms, equal bags of equal length are scored once, and the result is
    handed to the documents behind them.

    Null and empty texts, and texts without any term, are in no result, as documents or as
    items. A document without an id counts in the statistics only; one that is repeated is
    ranked each time. Of rows that repeat an item's id, the one with the smallest text counts.
    """
    spark, results = docs.sparkSession, []
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    rows = items.groupBy(F.col(f"`{item_id}`").alias("item_id")).agg(F.min(F.col(f"`{item_text}`")).alias("text"))
    queue = rows.filter("text is not null").toLocalIterator()
    while block := list(islice(queue, ITEMS_PER_BLOCK)):
        terms, owner = text_terms(pa.array([r["text"] for r in block], pa.string()))
        coded = terms.dictionary_encode()
        places = coded.indices.to_numpy()
        path = work_dir(spark, "term-bags")
        term_bags(docs, coded.dictionary.to_pylist(), doc_id, text).write.parquet(path)
        bags = spark.read.parquet(path)
        n, total = bags.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
        if not total or not len(places):
            continue
        held = document_frequencies(bags, len(coded.dictionary))
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * x + 1))) for x in held.tolist()])
        length = F.lit(100 - LENGTH_WEIGHT) + F.expr(f"({LENGTH_WEIGHT}L * n_terms * {n}L) div {total}L")
        found = best_classes(bag_classes(bags, length, k), weights,
                             [places[owner == at] for at in range(len(block))], k)
        names = spark.createDataFrame([(at, r["item_id"]) for at, r in enumerate(block)],
                                      T.StructType([T.StructField("item", T.IntegerType()), rows.schema["item_id"]]))
        ranked = (found.withColumn("doc_id", F.explode("members")).withColumn("rank", F.row_number().over(best))
                  .filter(F.col("rank") <= k))
        results.append(ranked.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return spark.createDataFrame([], T.StructType([
            rows.schema["item_id"], T.StructField("rank", T.IntegerType()),
            T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())]))
    return functools.reduce(DataFrame.unionByName, results)
