"""Graph and machine-learning jobs over the link, point and rating tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions.parsing import parse_edges, parse_labelled_points
from kontor.operators import graph as G
from kontor.operators import ml as M
from kontor.session import read_table

PAGE_RANK_ROUNDS = 10
KMEANS_K = 4
LOGISTIC_ROUNDS = 5
FEATURES = 10


def _edges(spark: SparkSession, d: str) -> DataFrame:
    return parse_edges(read_table(spark, d, "link_lines"))


def page_rank(spark: SparkSession, d: str) -> DataFrame:
    """Ten rounds of unnormalised PageRank over the web link graph."""
    return G.page_rank(_edges(spark, d), PAGE_RANK_ROUNDS)


def transitive_closure(spark: SparkSession, d: str) -> DataFrame:
    """Every (src, dst) pair of the link graph joined by a path."""
    return G.transitive_closure(_edges(spark, d))


def _points(spark: SparkSession, d: str) -> DataFrame:
    return parse_labelled_points(read_table(spark, d, "point_lines"), width=FEATURES,
                                 keep=("point_id",))


def kmeans(spark: SparkSession, d: str) -> DataFrame:
    """Four clusters by Lloyd's algorithm, started at the four lowest-id points."""
    points = _points(spark, d)
    initial = [r.features for r in points.orderBy("point_id").limit(KMEANS_K).collect()]
    centres, _ = M.kmeans(points, initial, tol=0.001, max_iter=100)
    return M.cluster_sizes(points, centres)


def logistic_regression(spark: SparkSession, d: str) -> DataFrame:
    """Weights after five full-batch gradient steps on the ±1-labelled points."""
    points = _points(spark, d).filter(F.col("label").isin(1.0, -1.0))
    w = M.logistic_regression(points, LOGISTIC_ROUNDS, dim=FEATURES)
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(w)],
                                 "feature int, weight double")


def als_factorize(spark: SparkSession, d: str) -> DataFrame:
    """Rank-10 user and movie factors by five rounds of ALS (lambda 0.01)."""
    users, movies = M.als_factorize(read_table(spark, d, "ratings"), rank=10, iterations=5,
                                    reg=0.01)
    return (users.select(F.lit("user").alias("kind"), "id", "factors")
            .unionByName(movies.select(F.lit("movie").alias("kind"), "id", "factors")))


def factorization_rmse(spark: SparkSession, d: str) -> DataFrame:
    """RMSE of stand-in factors: user (mean of u, 1), movie (1, mean of m - overall mean)."""
    pairs = M.average_ratings(read_table(spark, d, "ratings"))
    overall = pairs.agg(F.avg("rating")).collect()[0][0]
    users = pairs.groupBy("user_id").agg(
        F.array(F.avg("rating"), F.lit(1.0)).alias("factors")).withColumnRenamed("user_id", "id")
    movies = pairs.groupBy("movie_id").agg(
        F.array(F.lit(1.0), F.avg("rating") - F.lit(overall)).alias("factors")
    ).withColumnRenamed("movie_id", "id")
    return M.factorization_rmse(pairs, users, movies)


# ------------------------------------------------------------------ equivalent SQL

EDGES_SQL = r"""
edges AS (
  SELECT DISTINCT n[1] AS src, n[2] AS dst FROM (
    SELECT list_filter(regexp_split_to_array(line, '[ \t\n\r\f\x0B]+'), lambda t: t <> '') AS n
    FROM link_lines) WHERE len(n) >= 2
)"""


def _page_rank_sql(rounds: int) -> str:
    steps = [f"r{k} AS (SELECT l.dst AS node, 0.15 + 0.85 * sum(r.rank * l.w) AS rank "
             f"FROM r{k - 1} r JOIN links l ON r.node = l.src GROUP BY l.dst)"
             for k in range(1, rounds + 1)]
    return (f"WITH {EDGES_SQL},\n"
            "deg AS (SELECT src, count(*) AS d FROM edges GROUP BY src),\n"
            "links AS (SELECT e.src, e.dst, 1.0 / d.d AS w FROM edges e JOIN deg d USING (src)),\n"
            "r0 AS (SELECT DISTINCT src AS node, 1.0::DOUBLE AS rank FROM edges),\n"
            + ",\n".join(steps) + f"\nSELECT node, rank FROM r{rounds}")


# PageRank unrolled into ten rounds of plain SQL.
PAGE_RANK_SQL = _page_rank_sql(PAGE_RANK_ROUNDS)

TRANSITIVE_CLOSURE_SQL = f"""
WITH RECURSIVE {EDGES_SQL.strip()},
tc(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT tc.src, e.dst FROM tc JOIN edges e ON tc.dst = e.src)
SELECT src, dst FROM tc
"""

POINTS_SQL = r"""
pts AS (
  SELECT * FROM (
    SELECT list_transform(
             list_filter(regexp_split_to_array(line, '[ \t\n\r\f\x0B]+'), lambda t: t <> ''),
             lambda t: TRY_CAST(t AS DOUBLE)) AS v
    FROM point_lines)
  WHERE len(v) = 11 AND list_count(v) = 11
    AND NOT list_bool_or(list_transform(v, lambda a: isnan(a)))
    AND v[1] IN (1.0, -1.0)
)"""


def _logistic_sql(rounds: int, dim: int) -> str:
    zero = ", ".join(f"0.0::DOUBLE AS w{j}" for j in range(1, dim + 1))
    parts = [f"w0 AS (SELECT {zero})"]
    for k in range(1, rounds + 1):
        dot = " + ".join(f"p.v[{j + 1}] * w.w{j}" for j in range(1, dim + 1))
        upd = ", ".join(f"any_value(w{j}) - sum(x{j} * f) AS w{j}" for j in range(1, dim + 1))
        xs = ", ".join(f"p.v[{j + 1}] AS x{j}" for j in range(1, dim + 1))
        ws = ", ".join(f"w.w{j}" for j in range(1, dim + 1))
        parts.append(
            f"w{k} AS (SELECT {upd} FROM (SELECT {xs}, {ws}, "
            f"(1.0 / (1.0 + exp(-p.v[1] * ({dot}))) - 1.0) * p.v[1] AS f "
            f"FROM pts p, w{k - 1} w))")
    unpivot = " UNION ALL ".join(f"SELECT {j} AS feature, w{j} AS weight FROM w{rounds}"
                                 for j in range(1, dim + 1))
    return f"WITH {POINTS_SQL.strip()},\n" + ",\n".join(parts) + f"\n{unpivot}"


# Logistic regression unrolled into five rounds of plain SQL.
LOGISTIC_REGRESSION_SQL = _logistic_sql(LOGISTIC_ROUNDS, FEATURES)

FACTORIZATION_RMSE_SQL = """
WITH pairs AS (
  SELECT user_id, movie_id, avg(rating) AS r FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2),
um AS (SELECT user_id, avg(r) AS mu FROM pairs GROUP BY 1),
mm AS (SELECT movie_id, avg(r) AS mm FROM pairs GROUP BY 1),
g AS (SELECT avg(r) AS g FROM pairs)
SELECT count(*) AS n, sqrt(avg(power(um.mu + (mm.mm - g.g) - p.r, 2))) AS rmse
FROM pairs p JOIN um USING (user_id) JOIN mm USING (movie_id), g
"""
