"""Chat turns are made up for the tests."""

import hashlib
import random

import pytest

from chorus.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, n1 string"


def table(spark, turns):
    return spark.createDataFrame([(*t, "other column") for t in turns], SCHEMA).repartition(5)


def sequences(turns, ids=()):
    """Each conversation's (role, text) in order; turns of one conversation must differ."""
    found = {c: [] for c in ids}
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        found.setdefault(conv, []).append((role or "", text or ""))
    return found


def expected(found):
    """All nodes by looking at every prefix of every conversation."""
    members = {}
    for conv, turns in found.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(o) == len(m) + 1 and o[:len(m)] == m for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        ends = ",".join(str(c) for c in sorted(convs) if len(found[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def got(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("limit", [1, 4, 1000])
def test_against_every_prefix(spark, monkeypatch, limit):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", 3)
    rng = random.Random(limit)
    turns, texts = [], ["a", "bé", "", None]
    for conv in range(40):
        first = rng.choice([None, 0, -4])
        for i in range(rng.randrange(9)):
            turns.append((conv * 3, first if i == 0 else i * 2, rng.choice(["user", None]) if i else "user", rng.choice(texts[:2 + i])))
    turns += [(500, i, "user", "a") for i in range(30)] + [(501, i, "user", "a") for i in range(31)]
    silent = [2, 7, 500]
    df = prefix_trie.prefixes(table(spark, turns), spark.createDataFrame([(i,) for i in silent], "conv_id long"), limit)
    assert got(df) == expected(sequences(turns, silent))


def test_odd_tables(spark):
    turns = [(1, 0, "user", "x"), (1, 0, "user", "x"), (2, 5, "user", "x"), (None, 0, "user", "x"), (3, None, None, None), (4, 1, "user", "y" * 300_000)]
    known = [t for t in turns if t[0] is not None]
    assert got(prefix_trie.prefixes(table(spark, turns))) == expected(sequences(known))
    assert prefix_trie.prefixes(table(spark, turns).limit(0)).count() == 0


def test_queue_spills_and_merges(monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK_ITEMS", 3)
    rng, queue = random.Random(1), prefix_trie.Queue(10)
    items = [(rng.randrange(20), i) for i in range(200)]
    for key, value in items:
        queue.put((key,), (value,))
    assert queue.spilled > 10 and len(queue.items) <= 10
    for key in range(20):
        assert sorted(v for v, in queue.take((key,))) == sorted(v for k, v in items if k == key)
