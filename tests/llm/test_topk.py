import numpy as np

from chorus.llm import topk


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def slow(vectors, asks, k):
    out = set()
    for q, v in asks:
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in vectors if i != q and w is not None)
        out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])}
    return out


def test_matches_all_pairs_over_shards(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 300, (6, 8))
    vectors = [(i, (centres[i % 6] + rng.normal(0, 40, 8)).astype(int).tolist()) for i in range(1500)]
    vectors += [(2000 + i, vectors[i][1]) for i in range(40)]  # ties
    asks = vectors[::50]
    got = topk.nearest(table(spark, vectors), table(spark, asks), k=10, shard_rows=600)
    assert {tuple(r) for r in got.collect()} == slow(vectors, asks, 10)


def test_odd_rows(spark):
    vectors = [(1, [1, 2]), (2, [3]), (3, None), (4, []), (5, [1 << 40, 1 << 40]), (6, [(1 << 40) + 1, 1 << 40])]
    asks = [(1, [1, 2]), (1, [1, 2]), (3, None), (5, [1 << 10, 1 << 11])]
    got = {tuple(r) for r in topk.nearest(table(spark, vectors), table(spark, asks), k=10).collect()}
    assert got == slow(vectors, [asks[0], asks[3]], 10)
    assert topk.nearest(table(spark, vectors).limit(0), table(spark, asks), k=3).count() == 0
    assert topk.nearest(table(spark, vectors), table(spark, asks).limit(0), k=3).count() == 0


def test_search_skips_balls_below_the_floor():
    rng = np.random.default_rng(4)
    near, far = rng.integers(0, 9, (2000, 4)), rng.integers(900, 909, (2000, 4))
    tree = topk.BallTree(np.arange(4000), np.concatenate([near, far]))
    best = tree.search([1, 1, 1, 1], 5, -1, None)
    assert min(score for score, _ in best) >= 3600
    assert tree.search([1, 1, 1, 1], 5, -1, 10_000) == []
