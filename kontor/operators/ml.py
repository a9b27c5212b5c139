"""Machine-learning jobs: k-means, logistic regression, ALS and RMSE scoring.

The points stay distributed; each round is one Spark aggregate whose result has a
size fixed by the model (k centres or d weights), and only that goes to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _dot(features: Column, weights: Sequence[float]) -> Column:
    return sum((F.get(features, i) * F.lit(float(w)) for i, w in enumerate(weights)), F.lit(0.0))


def _sq_dist(features: Column, centre: Sequence[float]) -> Column:
    # get() instead of [] : the optimizer may evaluate this before a size filter.
    return sum(((F.get(features, i) - F.lit(float(c))) * (F.get(features, i) - F.lit(float(c)))
                for i, c in enumerate(centre)), F.lit(0.0))


def assign_clusters(points: DataFrame, centres: Sequence[Sequence[float]],
                    features: str = "features") -> DataFrame:
    """Add ``cluster``: index of the nearest centre, ties to the lowest index."""
    x = F.col(features)
    d = F.array(*[_sq_dist(x, c) for c in centres])
    return points.withColumn("cluster", (F.array_position(d, F.array_min(d)) - 1).cast("int"))


def kmeans(points: DataFrame, initial: Sequence[Sequence[float]], tol: float = 0.001,
           max_iter: int = 100, features: str = "features") -> tuple[list[list[float]], int]:
    """Lloyd's algorithm from the given initial centres.

    Each round assigns points to the nearest centre and moves every centre to the mean
    of its points (a centre without points stays). Stops after the first round whose
    summed squared centre movement is at most ``tol``, or after ``max_iter`` rounds.
    Returns the centres and the number of rounds run.
    """
    dim = len(initial[0])
    centres = [list(map(float, c)) for c in initial]
    cached = points.select(features).persist(StorageLevel.MEMORY_AND_DISK)
    rounds = 0
    try:
        for rounds in range(1, max_iter + 1):
            means = (assign_clusters(cached, centres, features).groupBy("cluster")
                     .agg(*[F.avg(F.get(F.col(features), i)).alias(f"m{i}") for i in range(dim)])
                     .collect())
            new = [list(c) for c in centres]
            for r in means:
                new[r["cluster"]] = [float(r[f"m{i}"]) for i in range(dim)]
            moved = sum(sum((a - b) ** 2 for a, b in zip(o, n)) for o, n in zip(centres, new))
            centres = new
            if moved <= tol:
                break
    finally:
        cached.unpersist()
    return centres, rounds


def cluster_sizes(points: DataFrame, centres: Sequence[Sequence[float]],
                  features: str = "features") -> DataFrame:
    """(cluster_id, center, points) for every centre, empty clusters included."""
    spark = points.sparkSession
    counts = assign_clusters(points, centres, features).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("points"))
    table = spark.createDataFrame([(i, [float(v) for v in c]) for i, c in enumerate(centres)],
                                  "cluster_id int, center array<double>")
    return (table.join(F.broadcast(counts), table["cluster_id"] == counts["cluster"], "left")
            .select("cluster_id", "center",
                    F.coalesce(F.col("points"), F.lit(0)).cast("long").alias("points")))


def logistic_regression(points: DataFrame, iterations: int = 5,
                        initial: Sequence[float] | None = None, dim: int = 10,
                        label: str = "label", features: str = "features") -> list[float]:
    """Full-batch gradient descent with step 1, labels ±1, no intercept:
    ``w -= sum(x * (1 / (1 + exp(-y * w.x)) - 1) * y)``."""
    w = [0.0] * dim if initial is None else [float(v) for v in initial]
    cached = points.select(label, features).persist(StorageLevel.MEMORY_AND_DISK)
    x, y = F.col(features), F.col(label)
    try:
        for _ in range(iterations):
            factor = (F.lit(1.0) / (F.lit(1.0) + F.exp(-y * _dot(x, w))) - F.lit(1.0)) * y
            grad = cached.agg(*[F.sum(F.get(x, i) * factor).alias(f"g{i}") for i in range(dim)]).collect()[0]
            w = [wi - float(grad[f"g{i}"] or 0.0) for i, wi in enumerate(w)]
    finally:
        cached.unpersist()
    return w


def average_ratings(ratings: DataFrame, user: str = "user_id", item: str = "movie_id",
                    rating: str = "rating") -> DataFrame:
    """One averaged rating per (user, item); null ratings ignored."""
    return (ratings.filter(F.col(rating).isNotNull())
            .groupBy(user, item).agg(F.avg(rating).alias(rating)))


def als_factorize(ratings: DataFrame, rank: int = 10, iterations: int = 5, reg: float = 0.01,
                  seed: int = 42, user: str = "user_id", item: str = "movie_id",
                  rating: str = "rating") -> tuple[DataFrame, DataFrame]:
    """Alternating least squares with regularisation ``reg * n`` per factor.

    Uses Spark ML's block ALS, whose regularisation is scaled by each factor's number
    of ratings (weighted-lambda). Returns (user factors, item factors) as
    ``(id bigint, factors array<double>)``.
    """
    from pyspark.ml.recommendation import ALS

    pairs = average_ratings(ratings, user, item, rating).checkpoint(eager=True)
    users = dense_index(pairs.select(user).distinct(), user)
    items = dense_index(pairs.select(item).distinct(), item)
    data = (pairs.join(users, user).join(items, item)
            .select(F.col(f"{user}_index").alias("u"), F.col(f"{item}_index").alias("i"),
                    F.col(rating).cast("float").alias("r")))
    model = ALS(rank=rank, maxIter=iterations, regParam=reg, userCol="u", itemCol="i",
                ratingCol="r", seed=seed, implicitPrefs=False, nonnegative=False,
                checkpointInterval=2).fit(data)

    def table(factors: DataFrame, index: DataFrame, key: str) -> DataFrame:
        return (factors.join(index, factors["id"] == index[f"{key}_index"])
                .select(F.col(key).cast("long").alias("id"),
                        F.col("features").cast("array<double>").alias("factors")))

    return table(model.userFactors, users, user), table(model.itemFactors, items, item)


def dense_index(keys: DataFrame, key: str) -> DataFrame:
    """Give each distinct key a dense int index ``<key>_index`` (0, 1, ...).

    ALS needs int ids; this maps arbitrary 64-bit ids onto a dense range. Keys are numbered
    within their partition, after the keys of the partitions before it; only the partitions'
    row counts are sorted in one place.
    """
    placed = keys.select(key, F.spark_partition_id().alias("_part"),
                         F.monotonically_increasing_id().alias("_id")).checkpoint(eager=True)
    counts = placed.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    return (placed.join(starts, "_part")
            .select(key, (F.col("_id") + F.col("_shift")).cast("int").alias(f"{key}_index")))


def factorization_rmse(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                       user: str = "user_id", item: str = "movie_id",
                       rating: str = "rating") -> DataFrame:
    """(n, rmse) of ``u . m`` against the averaged ratings."""
    u = user_factors.select(F.col("id").alias(user), F.col("factors").alias("_u"))
    m = item_factors.select(F.col("id").alias(item), F.col("factors").alias("_m"))
    pred = F.aggregate(F.zip_with("_u", "_m", lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    scored = pairs.join(u, user).join(m, item).select((pred - F.col(rating)).alias("_e"))
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"))
