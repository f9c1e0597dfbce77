import pytest

from chorus.llm import mixing


def slow_targets(sizes, weights=(5, 2, 1), most=3):
    """Cut at the cap and share the rest again, until no source is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in capped]
        left = total - sum(capped.values())
        target = capped | {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        over = {s: most * sizes[s] for s in free if target[s] > most * sizes[s] + 1e-9}
        if not over:
            return target
        capped |= over


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 10, "c": 10}, {"a": 1, "é": 50, "Z": 7, None: 3, "b": 900}, {"x": 5},
                                   {"a": 0, "b": 4}, {"a": 0}, {"a": 1, "b": 1, "c": 1, "d": 1, "e": 5000}])
def test_targets_match_resharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert got == pytest.approx(slow_targets(sizes))


def test_sources_come_near_their_targets(make_docs):
    rows = [(i, "word " * (i % 9 + 1), ["a", "b", "c", "d"][min(i % 7, 3)]) for i in range(6000)] + [(7000, None, None), (7001, "", "c")]
    docs = make_docs(rows).withColumnRenamed("n_chars", "size")
    mixed = mixing.mix(docs)
    once = mixed.toPandas()
    again = mixing.mix(docs.repartition(5)).toPandas()
    assert dict(zip(once.doc_id, once.copies)) == dict(zip(again.doc_id, again.copies))
    assert len(once) == len(rows) and once.copies.max() <= 3
    for _, own in once[once.source.notna()].groupby("source"):
        assert (own["size"] * own.copies).sum() == pytest.approx(own.target.iloc[0], rel=0.05)
    assert mixing.repeat_rows(mixed).count() == once.copies.sum()
    assert mixing.mix(docs.limit(0)).count() == 0
