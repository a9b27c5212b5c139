"""Graph and ML jobs: SQL where the result is exact, brute force or a law otherwise."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import assert_same, duck_for
from kontor.operators import graph, ml
from kontor.operators.graph import transitive_closure
from kontor.plans import analytics as Q


def test_page_rank_matches_sql(spark, sf001):
    assert_same(Q.page_rank(spark, sf001), duck_for(sf001), Q.PAGE_RANK_SQL, digits=6)


def test_page_rank_odd(spark, odd_dir):
    assert_same(Q.page_rank(spark, odd_dir), duck_for(odd_dir), Q.PAGE_RANK_SQL, digits=6)


def test_page_rank_with_split_hubs(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_PART", 2)
    assert_same(Q.page_rank(spark, odd_dir), duck_for(odd_dir), Q.PAGE_RANK_SQL, digits=6)


def test_keys_are_numbered_without_gaps(spark):
    keys = spark.range(0, 10**12, 10**9, numPartitions=7).filter("id % 7 != 3").withColumnRenamed("id", "user")
    numbers = [r.user_index for r in ml.dense_index(keys, "user").collect()]
    assert sorted(numbers) == list(range(keys.count()))


def test_transitive_closure_matches_sql(spark, sf001):
    assert_same(Q.transitive_closure(spark, sf001), duck_for(sf001), Q.TRANSITIVE_CLOSURE_SQL)


def test_transitive_closure_odd(spark, odd_dir):
    assert_same(Q.transitive_closure(spark, odd_dir), duck_for(odd_dir), Q.TRANSITIVE_CLOSURE_SQL)


@pytest.mark.parametrize("name,links", [
    ("chain", [(i, i + 1) for i in range(70)]),
    ("ring with a tail and a self link", [(i, (i + 1) % 23) for i in range(23)] + [(5, 100), (100, 101), (101, 101)]),
    ("random", [((i * 37) % 41, (i * i + 3 * i) % 43) for i in range(60)]),
    ("none", []),
])
def test_closure_doubles_path_lengths(spark, monkeypatch, name, links):
    """Same pairs as a search from every node, in rounds that grow with the logarithm of the distance."""
    after = {}
    for a, b in links:
        after.setdefault(a, set()).add(b)
    want = set()
    for start in after:
        open_nodes, reached = list(after[start]), set(after[start])
        while open_nodes:
            new = after.get(open_nodes.pop(), set()) - reached
            reached |= new
            open_nodes += new
        want |= {(start, end) for end in reached}
    stored = []
    edges = spark.createDataFrame(links, "src int, dst int")
    plain = type(edges).checkpoint
    monkeypatch.setattr(type(edges), "checkpoint", lambda df, eager=True: stored.append(1) or plain(df, eager))
    got = transitive_closure(edges).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert len(stored) <= 2 + 2 * 7


def test_logistic_regression_matches_sql(spark, odd_dir):
    assert_same(Q.logistic_regression(spark, odd_dir), duck_for(odd_dir),
                Q.LOGISTIC_REGRESSION_SQL, digits=6)


def test_factorization_rmse_matches_sql(spark, odd_dir):
    assert_same(Q.factorization_rmse(spark, odd_dir), duck_for(odd_dir),
                Q.FACTORIZATION_RMSE_SQL, digits=9)


def _points_numpy(con):
    rows = con.execute(f"WITH {Q.POINTS_SQL.replace('AND v[1] IN (1.0, -1.0)', '')} "
                       "SELECT v FROM pts").fetchall()
    return rows


def test_kmeans_matches_brute_force(spark, sf001):
    con = duck_for(sf001)
    pts = con.execute(
        "SELECT point_id, line FROM point_lines ORDER BY point_id").fetchall()
    xs = []
    for _, line in pts:
        toks = line.split()
        try:
            nums = [float(t) for t in toks]
        except ValueError:
            continue
        if len(nums) == 11 and not any(np.isnan(nums)):
            xs.append(nums[1:])
    x = np.array(xs)
    c = x[:4].copy()
    for _ in range(100):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        a = d.argmin(1)
        new = c.copy()
        for k in range(4):
            if (a == k).any():
                new[k] = x[a == k].mean(0)
        moved = ((new - c) ** 2).sum()
        c = new
        if moved <= 0.001:
            break
    a = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1).argmin(1)
    got = {r.cluster_id: r for r in Q.kmeans(spark, sf001).collect()}
    assert sorted(got) == [0, 1, 2, 3]
    for k in range(4):
        assert np.allclose(got[k].center, c[k], atol=1e-6)
        assert got[k].points == int((a == k).sum())


def test_als_fits_ratings(spark, sf001):
    out = Q.als_factorize(spark, sf001)
    users = out.filter("kind = 'user'").selectExpr("id AS user_id", "factors")
    movies = out.filter("kind = 'movie'").selectExpr("id AS movie_id", "factors")
    from kontor.operators import ml as M
    pairs = M.average_ratings(spark.read.parquet(f"{sf001}/ratings.parquet"))
    score = M.factorization_rmse(pairs, users.withColumnRenamed("user_id", "id"),
                                 movies.withColumnRenamed("movie_id", "id")).collect()[0]
    assert score.n == pairs.count()
    assert score.rmse <= 1.0
    assert {len(r.factors) for r in out.collect()} == {10}
