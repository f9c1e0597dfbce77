"""Corrupted rows are made up for the tests."""

import random
from hashlib import sha256

import pytest
from llm_texts import ODD_TEXTS

from chorus.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes, at):
    """The root over some nodes, and the siblings of one of them on the way."""
    siblings = []
    while len(nodes) > 1:
        run = at - at % 8
        siblings += [n for i, n in enumerate(nodes[run:run + 8]) if run + i != at]
        nodes, at = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0], siblings


def expected(rows):
    """(leaf, subroot, root, proof) of each row."""
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: [leaf(r) for r in sorted(trees[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))] for lang in order}
    roots = [climb(leaves[lang], 0)[0] for lang in order]
    for row in rows:
        own = leaf(row)
        subroot, low = climb(leaves[row[2]], leaves[row[2]].index(own))
        root, high = climb(roots, order.index(row[2]))
        yield own, subroot, root, digest(*low, *high)


@pytest.mark.parametrize("size", [1, 2, 8, 9, 64, 65, 100, 511, 512])
def test_places_in_the_log(size):
    height = merkle.height_over(size)
    for height in {height, 3}:
        nodes = [str(i) for i in range(size)]
        log = merkle.postorder(nodes, height)
        for level in range(height + 1):
            assert [log[merkle.position(level, i, size, height)] for i in range(len(nodes))] == nodes
            nodes = [merkle.parent(nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        assert len(log) == 1 + merkle.position(height, 0, size, height)


@pytest.mark.parametrize("levels", [1, 2])
def test_every_row_leads_to_the_root(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 8 ** levels)
    rng = random.Random(levels)
    rows = [(i, f"Text {i}", "en" if i % 3 else rng.choice(["de", None, "", "ä", "z"]), "site", i) for i in range(700)]
    rows += [(900 + i, text, "en", None, None) for i, text in enumerate(ODD_TEXTS)]
    table = lambda rows: spark.createDataFrame([(*r, "other column") for r in rows], SCHEMA).repartition(7)
    path = str(tmp_path / "manifest")
    merkle.write_manifest(table(rows), path)
    altered = [r if r[0] % 5 else (r[0], "changed", *r[2:]) for r in rows]
    got = {r.doc_id: r for r in merkle.verify(spark, path, table(altered + [(-1, "unknown", "en", "", 1)])).collect()}
    assert tuple(got.pop(-1)) == (-1, None, None, None, None, None, False)
    assert len(got) == len(rows)
    for row, (own, subroot, root, proof) in zip(rows, expected(rows)):
        r = got[row[0]]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (own, subroot, root, proof)
        assert r.verified == (r.folded_root == root) == bool(row[0] % 5)


def test_odd_tables(spark, tmp_path):
    rows = [(1, "a", "en", "s", 1)] * 3 + [(None, None, None, None, None)] * 2 + [(1, "b", "en", "s", 1), (None, "c", None, "s", 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    merkle.write_manifest(table, str(tmp_path / "repeated"))
    got = merkle.verify(spark, str(tmp_path / "repeated"), table).collect()
    assert len(got) == len(rows) and all(r.verified for r in got)
    assert sorted(r.leaf for r in got) == sorted(map(leaf, rows))
    merkle.write_manifest(table.limit(0), str(tmp_path / "empty"))
    assert merkle.verify(spark, str(tmp_path / "empty"), table.limit(0)).count() == 0
    assert [r.verified for r in merkle.verify(spark, str(tmp_path / "empty"), table).collect()] == [False] * len(rows)
    merkle.write_manifest(table.limit(1), str(tmp_path / "one"))
    one = merkle.verify(spark, str(tmp_path / "one"), table.limit(1)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == digest()
