"""Merkle fixity audit of archive replicas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.session import work_dir

# Offsets per node on each level, from the leaves' parents up; one root per archive file.
RANGE_BITS = (16, 22, 28, 34, 40)


def record_hashes(records: DataFrame, file: str = "file", offset: str = "offset",
                  payload: str = "payload") -> DataFrame:
    """The leaves of the trees: file, offset, hash and n, the number of equal rows.

    A null payload differs from an empty one. A record without an offset gets one from its
    hash, below zero, so that such records spread over ranges of their own.
    """
    body = F.col(f"`{payload}`").cast("binary")
    digest = F.when(body.isNull(), F.lit("null")).otherwise(F.sha2(body, 256))
    place = F.coalesce(F.col(f"`{offset}`").cast("long"), -1 - F.abs(F.xxhash64(digest) % 2**40))
    return (records.select(F.coalesce(F.col(f"`{file}`").cast("string"), F.lit("")).alias("file"),
                           place.alias("offset"), digest.alias("hash"))
            .groupBy("file", "offset", "hash").agg(F.count("*").alias("n")))


def _node_hash(*order: str) -> Column:
    """One hash over the children of a node in offset order."""
    child = F.struct(*order, F.col("hash").alias("child"))
    return F.sha2(F.to_json(F.sort_array(F.collect_list(child))), 256).alias("hash")


def _stored(df: DataFrame) -> DataFrame:
    path = work_dir(df.sparkSession, "fixity")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def build_tree(leaves: DataFrame) -> list[DataFrame]:
    """All levels from the leaves to one root per file, stored in the shared work folder.

    Level i has a node (file, node) for each range of 2**RANGE_BITS[i-1] offsets, hashed
    over its children in order. A record takes at least one offset, so a node never has
    more children than offsets in its range, and 64 on the levels above the first.
    """
    levels = [_stored(leaves)]
    below = levels[0].groupBy("file", F.shiftright("offset", RANGE_BITS[0]).alias("node")).agg(
        _node_hash("offset", "n"))
    levels.append(_stored(below))
    for finer, wider in zip(RANGE_BITS, RANGE_BITS[1:]):
        levels.append(_stored(levels[-1].groupBy(
            "file", F.shiftright("node", wider - finer).alias("parent")).agg(_node_hash("node"))
            .withColumnRenamed("parent", "node")))
    levels.append(_stored(levels[-1].groupBy("file").agg(_node_hash("node"))))
    return levels


def audit_replicas(left: DataFrame, right: DataFrame, file: str = "file", offset: str = "offset",
                   payload: str = "payload") -> DataFrame:
    """Records that differ between two replicas: file, offset, left_hash, right_hash, problem.

    The roots of both replicas' trees are compared first; from there only children of nodes
    that differ are read on, down to the records. ``problem`` is ``changed``, or
    ``missing left`` or ``missing right`` for a place that one side lacks. The hashes are
    lists, since damaged archives may hold several records at one offset; they leave out
    what both sides have. Equal records are counted, so a lost repeat is found. Equal
    replicas, also empty ones, give no rows.
    """
    trees = [build_tree(record_hashes(r, file, offset, payload)) for r in (left, right)]

    def differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
        a, b = a.withColumnRenamed("hash", "left_hash"), b.withColumnRenamed("hash", "right_hash")
        return a.join(b, keys, "full").filter(~F.col("left_hash").eqNullSafe(F.col("right_hash")))

    # Each level's findings are stored: both sides of the next level read them.
    branch = _stored(differing(trees[0][-1], trees[1][-1], ["file"]).select("file"))
    keys = ["file"]
    widths = [b - a for a, b in zip(RANGE_BITS, RANGE_BITS[1:])]
    for level in range(len(RANGE_BITS), 0, -1):
        sides = [t[level].withColumn("parent", F.shiftright("node", widths[level - 1]))
                 if level < len(RANGE_BITS) else t[level] for t in trees]
        a, b = (s.join(branch, keys, "left_semi").select("file", "node", "hash") for s in sides)
        branch = _stored(differing(a, b, ["file", "node"]).select("file", F.col("node").alias("parent")))
        keys = ["file", "parent"]
    a, b = (t[0].withColumn("parent", F.shiftright("offset", RANGE_BITS[0])).join(branch, keys, "left_semi")
            .select("file", "offset", "hash", "n") for t in trees)
    only_left = a.join(b, ["file", "offset", "hash", "n"], "left_anti").groupBy("file", "offset").agg(
        F.sort_array(F.collect_set("hash")).alias("left_hash"))
    only_right = b.join(a, ["file", "offset", "hash", "n"], "left_anti").groupBy("file", "offset").agg(
        F.sort_array(F.collect_set("hash")).alias("right_hash"))
    return only_left.join(only_right, ["file", "offset"], "full").select(
        "file", "offset", "left_hash", "right_hash",
        F.when(F.col("left_hash").isNull(), "missing left").when(F.col("right_hash").isNull(), "missing right")
        .otherwise("changed").alias("problem"))
