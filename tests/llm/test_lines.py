import random
import re
from collections import defaultdict

import pytest

from chorus.llm import lines
from chorus.llm.lines import dedupe_lines

WHITE = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(WHITE))


def slow(rows):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or doc == min(holders[key(x)])]
        yield doc, "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("common", [1, 8, 1000])
def test_matches_plain_python(make_docs, monkeypatch, common):
    monkeypatch.setattr(lines, "COMMON", common)  # none, some or all of the shared lines count as common
    rng = random.Random(2)
    pool = ["The same footer line", "  the SAME footer line\t", "short", "", "Überall Ähnliche ZEILE", "überall ähnliche ZEILE",
            "Überall ähnliche zeile", "ten chars!", "nine char", "\x0bten chars!\r", "line\x85with next-line sign"] + [f"own line number {i}" for i in range(30)]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randrange(12)))) for i in range(60)] + [(60, None), (61, "\n"), (62, "")]
    got = dedupe_lines(make_docs(rows)).select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, got)) == sorted(slow(rows))


def test_odd_rows(make_docs):
    shared = "a line that several hold"
    docs = make_docs([(None, shared), (1, shared), (1, "x\n" + shared), (2, shared)])
    got = sorted((r.doc_id or 0, r.text) for r in dedupe_lines(docs.withColumnRenamed("n_chars", "n_lines")).collect())
    assert got == [(0, shared), (1, shared), (1, "x\n" + shared), (2, "")]
    assert dedupe_lines(docs.limit(0)).count() == 0
    assert dedupe_lines(docs, min_docs=3).where("n_dropped > 0").count() == 0


def test_texts_of_many_lines(make_docs):
    text = "\n".join(f"line number {i} of many" for i in range(200_000))
    got = {r.doc_id: r for r in dedupe_lines(make_docs([(0, "line number 7 of many"), (1, text)])).collect()}
    assert got[1].n_dropped == 1 and got[1].text == text.replace("line number 7 of many\n", "", 1)
