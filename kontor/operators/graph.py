"""Iterative graph jobs as DataFrame loops: PageRank and transitive closure.

PageRank partitions the edge table by source once and keeps it cached, so each round
shuffles only the much smaller rank table. The closure doubles path lengths, so it takes
few rounds. Each round's result is checkpointed to the session's checkpoint folder, which bounds the lineage and lets a
lost executor recompute from the last round instead of from the start.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.session import checkpoint_root


LINKS_PER_PART = 1_000_000


def page_rank(edges: DataFrame, iterations: int = 10, damping: float = 0.85,
              partitions: int | None = None) -> DataFrame:
    """Unnormalised PageRank over distinct (src, dst) edges.

    Sources start at 1.0; each round a ranked source sends ``rank / out_degree`` to
    every target and a node's new rank is ``(1 - damping) + damping * received``.
    Nodes that receive nothing leave the ranking; mass sent to nodes without
    out-links is lost.

    The links of a source with more than ``LINKS_PER_PART`` lie in several parts, and its
    rank is sent to each. There is one such source per that many links at most.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = edges.select("src", "dst").distinct()
    degree = links.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    parts = F.ceil(F.col("deg") / LINKS_PER_PART).cast("int")
    links = (links.join(degree, "src")
             .select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w"), F.pmod(F.hash("dst"), parts).alias("part"))
             .repartition(n, "src", "part")
             .persist(StorageLevel.MEMORY_AND_DISK))
    hubs = degree.filter(F.col("deg") > LINKS_PER_PART).select("src", parts.alias("parts")).checkpoint(eager=True)
    ranks = links.select(F.col("src").alias("node")).distinct().withColumn("rank", F.lit(1.0))
    for _ in range(iterations):
        dealt = (ranks.join(hubs, ranks["node"] == hubs["src"], "left")
                 .select("node", "rank", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("at")))
        sent = (dealt.join(links, (dealt["node"] == links["src"]) & (dealt["at"] == links["part"]))
                .select("dst", (F.col("rank") * F.col("w")).alias("c")))
        ranks = (sent.groupBy("dst")
                 .agg((F.lit(1.0 - damping) + F.lit(damping) * F.sum("c")).alias("rank"))
                 .withColumnRenamed("dst", "node")
                 .checkpoint(eager=True))
    links.unpersist()
    return ranks


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All (src, dst) pairs joined by a path of one or more edges.

    Path lengths double each round. With the pairs up to a distance below 2^k known, those
    at exactly 2^k are two halves of 2^(k-1) put together, and those between 2^k and
    2^(k+1) are one of them followed by a known pair. So the number of rounds grows with
    the logarithm of the longest shortest path, and every pair is stored once, in the
    round of its distance. A cycle adds no pair twice, and ends the loop like any path.
    """
    checkpoint_root(edges.sparkSession)
    closure = leaps = edges.select("src", "dst").distinct().checkpoint(eager=True)

    def followed_by(first: DataFrame, second: DataFrame) -> DataFrame:
        onward = second.select(F.col("src").alias("mid"), F.col("dst").alias("end"))
        return first.join(onward, first["dst"] == onward["mid"]).select("src", F.col("end").alias("dst")).distinct()

    while True:
        leaps = followed_by(leaps, leaps).join(closure, ["src", "dst"], "left_anti").checkpoint(eager=True)
        if leaps.isEmpty():
            return closure
        nearer, closure = closure, closure.unionByName(leaps)
        further = followed_by(leaps, nearer).join(closure, ["src", "dst"], "left_anti").checkpoint(eager=True)
        closure = closure.unionByName(further)
