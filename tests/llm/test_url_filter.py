"""Pages, links and rules are made up for the tests."""

import random
import re

from chorus.llm import url_filter

RULES = [("com", "/", "allow"), ("bad.com", "/en/", "block"), ("good.bad.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("tie.org", "/a", "block"), ("tie.org", "/a", "allow")]


def parts(url):
    found = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    return (found[1].lower(), found[2]) if found else ("", "")


def rule(url):
    host, path = parts(url)
    fits = [(len(h + p), a == "allow", h + p, a) for h, p, a in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[2:] if fits else (None, None)


def plain(url):
    host, path = parts(url)
    query = "&".join(p for p in re.sub("(?s)#.*", "", url).partition("?")[2].split("&") if p and not p.startswith("utm_"))
    return host + path.rstrip("/") + ("?" + query if query else "") if host else url


def expected(urls, links):
    """Verdicts by following links one after another."""
    joined = {}

    def root(node):
        while joined.setdefault(node, node) != node:
            node = joined[node]
        return node

    for a, b in [("url:" + u, plain(u)) for u in urls if u] + [(plain(a), plain(b)) for a, b in links]:
        joined[root(a)] = root(b)
    actions = {}
    for u in filter(None, urls):
        if rule(u)[1]:
            actions.setdefault(root("url:" + u), set()).add(rule(u)[1])
    return [rule(u)[1] or ("block" if u and actions.get(root("url:" + u)) == {"block"} else "allow") for u in urls]


def judged(spark, pages, redirects=()):
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    moved = spark.createDataFrame(list(redirects), "url string, target string")
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [tuple(r)[1:] for r in sorted(url_filter.judge(table, rules, moved).collect())]


def test_rules_and_links_against_a_plain_search(spark):
    rng = random.Random(3)
    hosts = ["bad.com", "www.bad.com", "good.bad.com", "x.net", "a.org", "b.org", "c.org", "tie.org", "NET"]
    urls = [f"{rng.choice(['http', 'https'])}://{rng.choice(hosts)}/{rng.choice(['en', 'es', 'a'])}/{rng.randrange(9)}"
            f"{rng.choice(['', '/', '#top', '?utm_source=x', '?page=2'])}" for _ in range(300)]
    urls += [None, "", "no host", "http://a.org", "://a.org/es/", "http:///es/1", urls[0], urls[0]]
    real = [u for u in urls if "://" in (u or "")]
    redirects = [(rng.choice(real), rng.choice(real)) for _ in range(60)]
    got = judged(spark, [(u, None) for u in urls], redirects)
    assert got == [(*parts(u), rule(u)[0], v) for u, v in zip(urls, expected(urls, redirects))]
    assert {g[3] for g in got if g[2] is None} == {"allow", "block"}


def test_links_in_the_head_of_a_page():
    head = """<!-- <link rel=canonical href=/no> --><script>var a = '<link rel="canonical" href="/no">'</script>
        <LINK href='/b?x=1&amp;y=2' REL="Canonical"><link rel="icon" href="/i"><meta http-equiv=Refresh content="0; URL='c'">
        <link rel=canonical><meta http-equiv=refresh content=5>"""
    found = url_filter.declared_links("http://h.org/a/", f"<html><head>{head}</head><body><link rel=canonical href=/late></body>")
    assert found == ["http://h.org/b?x=1&y=2", "http://h.org/a/c"]
    assert url_filter.declared_links("http://h.org/", "<" * 40_000 + "canonical") == []


def test_a_blocked_page_takes_its_aliases_along(spark):
    link = '<head><link rel="canonical" href="https://x.net/es/1"></head>'
    pages = [("http://x.net/es/1", ""), ("http://a.org/copy", link), ("http://a.org/copy/#end", None), ("http://a.org/other", "canonical, refresh")]
    assert [v for *_, v in judged(spark, pages)] == ["block", "block", "block", "allow"]
    # An allowed address of the same page saves those without a rule, not the blocked one.
    assert [v for *_, v in judged(spark, pages + [("http://fine.com/1", link)])] == ["block", "allow", "allow", "allow", "allow"]


def test_odd_tables(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    pages = spark.createDataFrame([(None, None, "x", "y")] * 2, "page_id long, url string, rule string, _row string")
    assert [tuple(r) for r in url_filter.judge(pages, rules).collect()] == [(None, "", "", None, "allow")] * 2
    assert url_filter.judge(pages.limit(0), rules.limit(0)).count() == 0
