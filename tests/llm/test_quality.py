import random
import re
from collections import Counter

from llm_texts import ODD_TEXTS

from chorus.llm import quality


def slow(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeats = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeats += line in seen
            seen.add(line)
    count = Counter(zip(words, words[1:], words[2:]))
    again = {j for i in range(len(words) - 2) if count[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(again)


def test_signals_match_plain_python():
    rng = random.Random(7)
    texts = ODD_TEXTS + [" ".join(rng.choices(["a", "b", "c|", "é\n", "\n"], k=n)) for n in range(60)]
    for text in texts:
        assert quality.signals((text or "").encode()) == slow(text)


def test_bad_hosts_take_their_documents_along(make_docs):
    good = lambda i: " ".join(f"word{i}x{j}" for j in range(60))
    rows = [(i, good(i), f"site{i % 5}") for i in range(100)]
    rows += [(100 + i, "too short", "junk") for i in range(40)] + [(200, good(200), "junk")]
    rows += [(300, "short", "tiny"), (301, good(301), None), (302, None, None)]
    docs = make_docs(rows)
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert len(got) == len(rows)
    assert all(got[i].kept for i in range(100)) and got[301].kept
    assert got[200].host_failed and not got[200].kept and not got[200].base_failed
    assert got[300].base_failed and got[302].base_failed
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(100), 301]
    assert quality.judge(docs.limit(0)).count() == quality.keep_good(docs.limit(0)).count() == 0


def test_few_documents_do_not_condemn_a_host(make_docs):
    good = lambda i: " ".join(f"word{i}x{j}" for j in range(60))
    rows = [(i, good(i) if i % 10 else "short", f"site{i % 7}") for i in range(210)] + [(900, "short", "new"), (901, good(901), "new")]
    assert {r.doc_id: r.kept for r in quality.judge(make_docs(rows)).collect()}[901]


def test_small_hosts_of_equal_quality_keep_their_clean_documents(make_docs):
    rng = random.Random(12)
    good = lambda i: " ".join(f"word{i}x{j}" for j in range(60))
    rows = [(i, "short" if rng.random() < 0.3 else good(i), f"site{i // 3}") for i in range(1200)]
    clean = [i for i, text, _ in rows if text != "short"]
    assert sorted(r.doc_id for r in quality.keep_good(make_docs(rows)).collect()) == clean


def test_small_hosts_that_differ_are_told_apart(make_docs):
    good = lambda i: " ".join(f"word{i}x{j}" for j in range(60))
    # Of eight documents each, every second host has one clean one and the others one short one.
    rows = [(i, good(i) if (i % 8 == 0) == (i // 8 % 2 == 0) else "short", f"site{i // 8}") for i in range(400)]
    want = [i for i in range(400) if i // 8 % 2 and i % 8]
    assert sorted(r.doc_id for r in quality.keep_good(make_docs(rows)).collect()) == want


def test_a_rule_that_most_documents_fail_condemns_only_worse_hosts(make_docs):
    good = lambda i: " ".join(f"word{i}x{j}" for j in range(60))
    rows = [(i, good(i) if i // 20 % 10 < 4 else "short", f"site{i % 20}") for i in range(2000)]
    junk = [(5000 + i, "short" if i % 50 else good(i), "junk") for i in range(200)]
    assert sorted(r.doc_id for r in quality.keep_good(make_docs(rows + junk)).collect()) == [i for i, text, _ in rows if text != "short"]
