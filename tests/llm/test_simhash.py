import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from chorus.llm import simhash
from chorus.llm.common import components


def slow_print(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


@pytest.mark.parametrize("crowded", [4096, 2])
def test_groups_match_all_pairs(make_docs, crowded):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(40)]
    base = [rng.choices(words, k=rng.choice([1, 2, 3, 60, 400])) for _ in range(30)]
    texts = [None, "", "  \n"] + [" ".join(b) for b in base]
    for b in base * 2:  # near copies: one word changed
        b = b[:]
        b[rng.randrange(len(b))] = rng.choice(words)
        texts.append(" ".join(b).upper())
    rng.shuffle(texts)
    got = {r.doc_id: r for r in simhash.near_duplicates(make_docs(list(enumerate(texts))), crowded=crowded).collect()}
    prints = {i: slow_print(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == slow_groups(prints, 2)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_sliced_pairs(radius):
    rng = np.random.default_rng(radius)
    prints = rng.integers(0, 1 << 63, 300).astype(np.uint64)
    prints[100:] = prints[:200] ^ (np.uint64(1) << rng.integers(0, 64, 200).astype(np.uint64))
    prints[200:] ^= np.uint64(1) << rng.integers(0, 64, 100).astype(np.uint64)
    ends = np.repeat([130, 131, 300], [130, 1, 169])
    got = {(int(i), int(j)) for a, b in simhash.close_pairs(prints, ends, radius) for i, j in zip(a, b)}
    assert got == {(i, j) for i in range(300) for j in range(i + 1, ends[i])
                   if (int(prints[i]) ^ int(prints[j])).bit_count() <= radius}


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (200, 201)], "a long, b long")
    got = {r.node: r.root for r in components(edges).collect()}
    assert got == {i: 0 for i in range(61)} | {200: 200, 201: 200}


def test_keep_first_with_odd_rows(make_docs):
    docs = make_docs([(3, "a b c d"), (1, "a b c d"), (None, "a b c d"), (5, None), (4, ""), (None, "z y x"), (1, "a b c d")])
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "z y x"), (1, "a b c d"), (4, "")]
    assert simhash.keep_first(docs.limit(0)).count() == simhash.near_duplicates(docs.limit(0)).count() == 0
