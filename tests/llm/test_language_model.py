import math
import random
from collections import Counter

import numpy as np
import pytest
from llm_texts import ODD_TEXTS
from pyspark.sql import functions as F

from chorus.llm import language_model as lm


def two_tongues(n, seed=8):
    """Invented texts that each keep to one of two vocabularies."""
    rng = random.Random(seed)
    words = [[f"{c}{i}" for i in range(60)] for c in "ab"]
    weights = [1 / (i + 1) for i in range(60)]
    return [(i, " ".join(rng.choices(words[i % 2], weights, k=80))) for i in range(n)]


def test_context_helps_on_held_out_texts(make_docs):
    rows = two_tongues(400) + [(1000 + i, text) for i, text in enumerate(ODD_TEXTS)]
    got = lm.score(make_docs(rows), F.col("doc_id") % 10 == 0).toPandas().set_index("doc_id")
    train = Counter(w for i, text in rows if i % 10 for w in [*(text or "").encode().lower().split(), b""])
    total, distinct = sum(train.values()), len(train)
    for i, text in rows:
        tokens = [*(text or "").encode().lower().split(), b""]
        assert got.base_score[i] == pytest.approx(sum(math.log10((train[w] + .1) / (total + .1 * (distinct + 1))) for w in tokens))
        assert (got.n_tokens[i], got.n_known[i], got.train_tokens[i]) == (len(tokens), sum(w in train for w in tokens), total)
    held = got[got.held_out & (got.index < 1000)]
    assert held.score.sum() / held.n_tokens.sum() > held.base_score.sum() / held.n_tokens.sum() + 0.1


def test_rare_words_are_counted_by_the_join(make_docs, monkeypatch):
    rows = two_tongues(60)
    whole = lm.score(make_docs(rows), F.col("doc_id") % 10 == 0).toPandas().set_index("doc_id").sort_index()
    monkeypatch.setattr(lm, "DICTIONARY", 20)
    few = lm.score(make_docs(rows), F.col("doc_id") % 10 == 0).toPandas().set_index("doc_id").sort_index()
    assert few.base_score.tolist() == pytest.approx(whole.base_score.tolist())
    assert few.n_known.tolist() == whole.n_known.tolist()


def small_model():
    """A model of four words, all of different counts, with random weights."""
    words = lm.Dictionary([b"", b"x", b"y", b"z"], np.array([5, 4, 3, 2]))
    sizes = np.zeros(lm.UNITS)
    sizes[:4], sizes[lm.OWN:] = words.counts + lm.SMOOTH, lm.SMOOTH
    model = lm.plant(np.arange(lm.UNITS), sizes, 1 << 10)
    model.weights[:] = np.random.default_rng(9).normal(size=model.weights.shape)
    return words, model


def test_probabilities_sum_to_one():
    words, model = small_model()
    context = lm.features(np.array([0, 0, 0, 1, 2], np.uint16), np.array([4]))
    known = sum(10 ** model.log10(context, np.array([u]))[0] * (words.counts[u] + .1) for u in range(4))
    unknown = sum(10 ** model.log10(context, np.array([u]))[0] * .1 for u in range(lm.OWN, lm.UNITS))
    assert known + unknown == pytest.approx(1, abs=1e-5)


def test_training_follows_the_gradient():
    """One step on one token moves the weights of its features, and only those, towards its choices."""
    _, model = small_model()
    model.weights[:] = 0
    flat, at = np.array([0, 1, 2, 3], np.uint16), np.array([3])
    change = lm.learn(model, [(flat, at)])
    moved = {int(s) for nodes in model.nodes for s in model.slots(lm.features(flat, at), nodes[flat[at]]).ravel()}
    assert set(np.flatnonzero(change[:, -1])) == moved
    before = model.log10(lm.features(flat, at), flat[at])
    model.weights += change[:, :-1]
    assert model.log10(lm.features(flat, at), flat[at])[0] > before[0]


def test_context_tells_equally_frequent_words_of_a_class_apart(make_docs):
    """In these invented texts "s0" follows "a" and "s1" follows "b", all four equally often."""
    rows = [(i, " ".join(random.Random(i).choices(["a s0", "b s1"], k=60))) for i in range(1, 200)]
    rows += [(1000, "a s0 b s1 " * 20), (2000, "a s1 b s0 " * 20)]
    got = lm.score(make_docs(rows), F.col("doc_id") >= 1000).toPandas().set_index("doc_id")
    assert got.base_score[1000] == pytest.approx(got.base_score[2000])
    assert got.score[1000] > got.score[2000] + 5


def test_tables_without_training_texts(make_docs):
    docs = make_docs([(1, "a b"), (2, None)])
    got = lm.score(docs, F.lit(True)).toPandas()
    assert got.n_known.tolist() == [0, 0] and np.isfinite(got.score).all()
    assert lm.score(docs.limit(0), F.lit(False)).count() == 0


def test_what_tasks_learn_is_sent_on_once(spark):
    """The arrays of many tasks are added up in one step after them, not in several that each write them again."""
    texts = spark.range(40, numPartitions=20).select(F.expr("unhex(repeat('0100', int(id)))").alias("units"))
    spark.sparkContext.setJobGroup("sum", "sum")
    found = lm.total(texts, lambda batches: np.bincount(np.concatenate([flat[at] for flat, at in batches]), minlength=100), np.zeros(100, np.int64))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found.tolist() == [0, sum(range(40))] + [0] * 98
    status = spark.sparkContext.statusTracker()
    assert [len(status.getJobInfo(job).stageIds) for job in status.getJobIdsForGroup("sum")] == [2]
