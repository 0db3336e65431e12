import math
import random

import numpy as np
import pytest

from lanewise.llm import topk_search

SCHEMA = "vec_id long, embedding array<float>"


def vectors(n, width=12, seed=4):
    rng = random.Random(seed)
    rows = [(i, [rng.choice([-1, 1]) * rng.randrange(0, 64) / 64 for _ in range(width)]) for i in range(n)]
    rows[5] = (5, rows[6][1])  # ties
    odd = [None, [None] + [1.0] * (width - 1), [math.nan] * width, [math.inf] + [0.0] * (width - 1), [], [0.5]]
    return rows + [(n + i, v) for i, v in enumerate(odd)]


def by_hand(rows, queries, k):
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    for q in queries & usable.keys():
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v, strict=False)), i) for i, v in usable.items() if i != q)
        yield from ((q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1))


@pytest.mark.parametrize("per_shard", [topk_search.CANDIDATES_PER_SHARD, 100])
def test_results_equal_a_full_comparison(spark, monkeypatch, per_shard):
    monkeypatch.setattr(topk_search, "CANDIDATES_PER_SHARD", per_shard)
    monkeypatch.setattr(topk_search, "QUERIES_PER_BLOCK", per_shard // 10)
    rows = vectors(700)
    table = spark.createDataFrame(rows, SCHEMA)
    found = sorted(tuple(r) for r in topk_search.top_k(table.where("vec_id % 7 = 0 or vec_id >= 700"), table, 5).collect())
    assert found == sorted(by_hand(rows, {i for i, _ in rows if i % 7 == 0 or i >= 700}, 5))


def test_blocks_meet_their_shards_in_separate_tasks(spark, monkeypatch):
    """Tasks that Spark doesn't merge still get both sides of every cell."""
    monkeypatch.setattr(topk_search, "CANDIDATES_PER_SHARD", 100)
    monkeypatch.setattr(topk_search, "QUERIES_PER_BLOCK", 10)
    rows = vectors(300)
    table = spark.createDataFrame(rows, SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = sorted(tuple(r) for r in topk_search.top_k(table.where("vec_id % 7 = 0"), table, 5).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == sorted(by_hand(rows, {i for i, _ in rows if i % 7 == 0}, 5))


def test_fewer_candidates_than_asked_for(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [0.5]), (3, None)], SCHEMA)
    assert sorted(tuple(r) for r in topk_search.top_k(table, table, 5).collect()) == [(1, 1, 2, 256 * 128), (2, 1, 1, 256 * 128)]
    assert topk_search.top_k(table.where("false"), table.where("false"), 5).count() == 0


def test_large_components(spark, monkeypatch):
    """Large vectors mix with small ones, and none is left out."""
    rng = random.Random(6)
    rows = [(i, [rng.choice([0.5, -3.0, 1e6, 2e6 + 0.3, -1e5]) if i % 3 else rng.random() for _ in range(6)]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(tuple(r) for r in topk_search.top_k(table, table, 5).collect()) == sorted(by_hand(rows, {i for i, _ in rows}, 5))


def test_scores_beyond_64_bits(spark):
    """Only scores that would be returned matter."""
    rows = [(1, [1e6] * 256), (2, [-1e6] * 256), (3, [1.0] * 256), (4, [0.5] * 256)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert [r.vec_id for r in topk_search.top_k(table.where("vec_id = 1"), table, 2).orderBy("rank").collect()] == [3, 4]
    with pytest.raises(Exception, match="does not fit 64 bits"):
        topk_search.top_k(table.where("vec_id = 1"), table, 3).collect()
    assert topk_search.exact_terms(np.array([1e308]))[0] == int(1e308) * 256
