"""Word encoding, ranked search and whitening against the library or plain-Python versions.

All texts here are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from kontor.llm import jobs, ranking, whitening, wordbpe

SCHEMA = "doc_id long, text string, lang string, rank int, terms string, item string"


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    path = jobs.tokenizer_path(jobs.WORD_TOKENIZER_FILE)
    return path, Tokenizer.from_file(path)


def odd_texts() -> list[str]:
    rng = random.Random(5)
    signs = "aeslrvtmd''''' \n.1٣ñéΣK!,漢🎉"
    drawn = ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(3000)]
    return ["", " \n", "Σίσυφος ΟΔΟΣ", "a<|endoftext|>B<|startoftext|> <|ENDOFTEXT|>", "<|endoftext|>",
            "İstanbul \x00\x7f it's 'SUP 1234 don't we'll", "é ̧́a", "new letters ꟒՘ \U0003fc36a",
            "a" * 70_000 + "ñ" * 3000, "​　漢字かな 🎉🎉!!!?", "blank" + " " * 1_000_000 + "s", *drawn]


def test_texts_get_the_ids_of_the_library(spark, tokenizer, monkeypatch):
    path, library = tokenizer
    texts = odd_texts()
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    for letters in (wordbpe.LETTERS_PER_BLOCK, 50):
        monkeypatch.setattr(wordbpe, "LETTERS_PER_BLOCK", letters)
        ids, counts = wordbpe.word_encoder(path).encode(texts[:9] + texts[11:1000])
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == want[:9] + want[11:1000]
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    encoded = docs.select("doc_id", wordbpe.encode_texts(F.col("text"), path).alias("ids"))
    got = {r[0]: (r[1], r[2]) for r in encoded.select("doc_id", "ids", wordbpe.decode_ids(F.col("ids"), path)).collect()}
    assert got.pop(None) == ([], "")
    assert got == {i: (ids, library.decode(ids, skip_special_tokens=False)) for i, ids in enumerate(want)}


def test_token_digests(spark, odd_dir, tokenizer):
    _, library = tokenizer
    want = []
    for doc_id, text in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        texts = (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))
        want.append((doc_id, len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in texts)))
    assert rows_of(jobs.token_digests(spark, odd_dir)) == sorted(want, key=repr)


def terms_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_ranks(docs: list[tuple], items: list[tuple], k: int = 10) -> list[tuple]:
    """Every document scored for every item, one term at a time."""
    bags = [(doc_id, collections.Counter(terms_of(text))) for doc_id, text in docs]
    n, total = sum(bool(bag) for _, bag in bags), sum(bag.total() for _, bag in bags)
    held = collections.Counter(term for _, bag in bags for term in bag)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, bag in bags:
            m = 25 + 75 * bag.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in terms_of(text))
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("items_per_block", [256, 7])
def test_ranked_documents(spark, odd_dir, monkeypatch, items_per_block):
    monkeypatch.setattr(ranking, "ITEMS_PER_BLOCK", items_per_block)
    docs, items = (spark.read.parquet(f"{odd_dir}/{n}.parquet").select(i, "text")
                   for n, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    if items_per_block == 7:
        items = items.filter("item_id < 15")
    got = ranking.rank_documents(docs, items)
    assert rows_of(got) == brute_ranks(docs.collect(), items.collect())


def test_ranking_of_odd_rows(spark, monkeypatch):
    """Copies, ties, repeated rows, missing ids and texts, and clashing column names."""
    monkeypatch.setattr(ranking, "PRODUCTS_PER_STEP", 10)
    texts = ["Red fox", "red-fox!", "fox red red", None, "", "...", "öl 42 fox", "x " * 5000 + "fox"]
    rows = [(i, texts[i % len(texts)], "en", 1, "t", "i") for i in range(60)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "fox", "en", 1, "t", "i")], SCHEMA)
    items = spark.createDataFrame([(1, "FOX fox red"), (2, "öl"), (3, None), (4, "--"), (5, "absent"), (1, "FOX fox red")],
                                  "item_id int, text string")
    got = ranking.rank_documents(docs, items)
    assert rows_of(got) == brute_ranks(docs.select("doc_id", "text").collect(),
                                       [(1, "FOX fox red"), (2, "öl"), (4, "--"), (5, "absent")])
    for left, right in ((docs.limit(0), items), (docs, items.limit(0))):
        empty = ranking.rank_documents(left, right)
        assert empty.count() == 0 and empty.columns == ["item_id", "rank", "doc_id", "score"]


def whitened_by_hand(vectors: list[tuple], copies: bool = False):
    """Whitened values, up to the sign of each component, with their statistics."""
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v in vectors], np.int64)
    distinct, back, counts = np.unique(x, axis=0, return_inverse=True, return_counts=True)
    weights = counts if copies else np.ones_like(counts)
    n, sums = int(weights.sum()), weights @ distinct
    c = distinct - sums / n
    values, directions = np.linalg.eigh((c * weights[:, None]).T @ c / n)
    order = np.argsort(-values)[:16]
    deviation = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in distinct]
    return n, np.array(deviation)[back], (c @ directions[:, order] / np.sqrt(values[order]))[back], values[order] / values.sum()


@pytest.mark.parametrize("copies", [False, True])
def test_whitening(spark, odd_dir, copies):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    extra = table.filter("embedding is not null").limit(1).crossJoin(spark.range(200)).select(
        (F.col("id") + 10**6).alias("vec_id"), "embedding", "label")
    table = table.unionByName(extra)
    vectors = [(r.vec_id, r.embedding) for r in table.collect()
               if r.embedding and all(c is not None and math.isfinite(c) for c in r.embedding)]
    n, deviation, values, shares = whitened_by_hand(vectors, copies)
    got = collections.defaultdict(dict)
    for r in whitening.whiten(table, count_copies=copies).collect():
        got[r.vec_id][r.component] = r
    assert sorted(got) == sorted(v for v, _ in vectors)
    at = {vec_id: i for i, (vec_id, _) in enumerate(vectors)}
    signs = np.sign([got[vectors[0][0]][c].whitened * values[0][c - 1] for c in range(1, 17)])
    for vec_id, rows in got.items():
        assert sorted(rows) == list(range(1, 17))
        assert {(r.n, r.deviation) for r in rows.values()} == {(n, deviation[at[vec_id]])}
        assert np.allclose([rows[c].whitened for c in range(1, 17)] * signs, values[at[vec_id]], atol=1e-7)
        assert np.allclose([rows[c].explained for c in range(1, 17)], shares, rtol=1e-9)
        assert max(r.identity_error for r in rows.values()) < 1e-9


def test_whitening_of_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>, x string, weight int, hash int"
    def table(vectors):
        return spark.createDataFrame([(i, v, "x", 1, 2) for i, v in enumerate(vectors)], schema)
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0, None], [nan, 1.0], [inf, 1.0], [1e30, 1.0]]
    assert whitening.whiten(table(odd)).count() == 0
    assert whitening.whiten(table([[1.0, 2.0]] * 3)).count() == 0
    # Two lengths; in the second all variance lies in one direction.
    mixed = [*odd, [0.0, 0.0], [1.0, 0.0], [0.0, 2.0], [1.0, 2.0], [0.0, 0.0, 1.0], [1.0, 1.0, 1.0], None]
    got = whitening.whiten(table(mixed)).collect()
    assert sorted((r.vec_id, r.component, r.n) for r in got) == [
        *((v, c, 4) for v in range(6, 10) for c in (1, 2)), (10, 1, 2), (11, 1, 2)]
    assert all(abs(abs(r.whitened) - 1) < 1e-9 for r in got)
