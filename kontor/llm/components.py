"""Distributed connected components."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): equal roots mean connected.

    Every round lets each node follow its neighbour of smallest hash and contracts the
    graph to the nodes that were followed, which shrinks it by a constant factor. The
    moves of each round are written to the shared work folder and composed at the end,
    from the last round to the first. Minima are summed before they are shuffled, so a
    node with very many neighbours stays cheap. Null ends, loops and repeats add nothing.
    """
    spark = edges.sparkSession
    links = edges.select("a", "b")
    moves: list[DataFrame] = []
    while True:
        links = (links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                 .distinct())
        path = work_dir(spark, "component-links")
        links.write.parquet(path)
        links = spark.read.parquet(path)
        if links.isEmpty():
            break
        both = links.union(links.select("b", "a"))
        rank = F.struct(F.xxhash64("b").alias("rank"), F.col("b").alias("node"))
        own = F.struct(F.xxhash64("a").alias("rank"), F.col("a").alias("node"))
        path = work_dir(spark, "component-moves")
        (both.groupBy("a").agg(F.min(rank).alias("best"))
         .select(F.col("a").alias("node"), F.least(own, "best")["node"].alias("to"))
         .write.parquet(path))
        move = spark.read.parquet(path)
        moves.append(move)
        links = (links.join(move.toDF("a", "to_a"), "a").join(move.toDF("b", "to_b"), "b")
                 .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")))
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))

    def compose(later: DataFrame, move: DataFrame) -> DataFrame:
        later = later.toDF("to", "root")
        return (move.join(later, "to", "left")
                .select("node", F.coalesce("root", "to").alias("root")))

    last = moves[-1].toDF("node", "root")
    return reduce(compose, reversed(moves[:-1]), last)
