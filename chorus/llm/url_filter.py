"""Allow and block rules for pages, which also reach a page's other addresses."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.llm.common import components, save, slices
from chorus.llm.lines import LOWER, UPPER

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
#: Parameters that say where a visitor came from, not which page is meant.
TRACKING = r"^(?:utm_[^=]*|gclid|fbclid|msclkid|mc_[ce]id)(?:=|\z)"
ALLOW, BLOCK = "allow", "block"


def host(url: Column) -> Column:
    """What stands after the first :// up to /, ? or #, with A-Z in lower case; empty without a ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def address(url: Column) -> Column:
    """The form of a url that sites redirect its variants to; null without a host.

    Scheme, fragment, slashes at the end and tracking parameters make no difference.
    """
    query = F.array_join(F.filter(F.split(F.regexp_extract(url, PARTS, 3), "&"), lambda p: (p != "") & ~p.rlike(TRACKING)), "&")
    return F.when(host(url) != "", F.concat(host(url), F.rtrim(path(url), F.lit("/")), F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def judge(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict), one row per page.

    `rules` has host, path and action (allow or block). A rule fits its host and all
    subdomains when the page's path starts with the rule's; the longest fitting rule wins, allow before
    block among equally long ones. `rule` is its host and path, null where none fits.

    A page without a rule shares the fate of its other addresses: those it redirects to or from (`redirects`
    has url and target, as a crawler logs them), those its html names as canonical or refreshes to,
    and the plain form of its url. Such links join urls to groups of any size. A page goes
    when its group holds a blocked page and no allowed one.

    Pages with a null url, or one without ://, have neither host nor group and stay. Repeated pages return a row each. A null html
    names no links, and a missing html column means that there are none. An empty table returns no rows. Other columns are ignored.
    """
    html = F.col("html") if "html" in pages.columns else F.lit(None)
    url = F.col("url").cast("string")
    links = pages.where(html.rlike("(?i)canonical|refresh")).select(url.alias("url"), html.cast("string").alias("html")).mapInArrow(
        _declared, "url string, target string")
    if redirects is not None:
        links = links.unionAll(redirects.select(F.col("url").cast("string"), F.col("target").cast("string")))
    links = save(links, "page-links")
    rows = save(pages.select("page_id", url.alias("url"), host(url).alias("host"), path(url).alias("path"),
                             F.monotonically_increasing_id().alias("_row")), "pages")
    ruled = save(rows.join(_fitting(rows, rules), "_row", "left"), "ruled-pages")
    blocked = _blocked_urls(ruled, links).withColumn("_blocked", F.lit(True))
    return (ruled.withColumn("_url", _id(F.col("url"))).join(blocked, "_url", "left")
            .withColumn("verdict", F.coalesce("action", F.when(F.col("_blocked"), BLOCK), F.lit(ALLOW)))
            .select("page_id", "host", "path", "rule", "verdict"))


def _fitting(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """(_row, rule, action): the longest rule of each page that has one."""
    rules = rules.select(F.col("host").alias("_host"), F.col("path").alias("_path"), "action").distinct()
    labels = lambda name: F.length(name) - F.length(F.replace(name, F.lit("."))) + 1
    deepest = rules.agg(F.max(labels(F.col("_host")))).first()[0] or 0  # no rule looks at more labels than these
    domain = lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n)  # the last n labels
    domains = rows.where("host <> ''").select("_row", "path", F.explode(F.transform(
        F.sequence(F.lit(1), F.least(F.lit(max(deepest, 1)), labels(F.col("host")))), domain)).alias("_host"))
    rule = F.concat("_host", "_path")
    return (domains.join(rules, "_host").where(F.startswith("path", F.col("_path")))
            .groupBy("_row").agg(F.max(F.struct(F.length(rule).alias("length"), (F.col("action") == ALLOW).alias("allows"),
                                                rule.alias("rule"), "action")).alias("best"))
            .select("_row", "best.rule", "best.action"))


def _id(url: Column) -> Column:
    """128 bits that stand for a url: short to sort by, and enough that no two urls share them."""
    return F.unhex(F.md5(url.cast("binary")))


def _blocked_urls(ruled: DataFrame, links: DataFrame) -> DataFrame:
    """(_url): ids of all urls in groups with a blocked page and no allowed one."""
    plain = lambda url: _id(F.coalesce(address(F.col(url)), F.col(url)))
    own = ruled.where("host <> ''").select(_id(F.col("url")).alias("a"), plain("url").alias("b"))
    named = links.where("url is not null and target is not null").select(plain("url").alias("a"), plain("target").alias("b"))
    groups = save(components(own.unionAll(named)), "address-groups")
    fate = (ruled.where("action is not null").select(_id(F.col("url")).alias("node"), "action").distinct().join(groups, "node")
            .groupBy("root").agg(F.bool_and(F.col("action") == BLOCK).alias("blocked")).where("blocked").select("root"))
    # Written, so that Spark knows their size and need not bring a large group together to join a short list.
    return groups.join(save(fate, "blocked-groups"), "root").select(F.col("node").alias("_url"))


class _Head(HTMLParser):
    """Links to a page's other addresses, which only its head may hold."""

    def __init__(self) -> None:
        super().__init__()
        self.links: list[str] = []
        self.open = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        values = {name: value or "" for name, value in reversed(attrs)}
        if tag == "body":
            self.open = False
        elif self.open and tag == "link" and "canonical" in values.get("rel", "").lower().split():
            self.links.append(values.get("href", ""))
        elif self.open and tag == "meta" and values.get("http-equiv", "").strip().lower() == "refresh":
            found = re.search(r"""(?is)[;,]\s*url\s*=\s*["']?([^"']+)""", values.get("content", ""))
            self.links.append(found[1] if found else "")


def declared_links(url: str, html: str, step: int = 1 << 14) -> list[str]:
    """Canonical links and refresh targets in the head of a page, as whole urls."""
    head = _Head()
    for start in range(0, len(html), step):
        head.feed(html[start:start + step])
        if not head.open:
            break
    found = []
    for link in filter(None, map(str.strip, head.links)):
        try:
            found.append(urljoin(url, link))
        except ValueError:  # not a url
            continue
    return found


def _declared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices([batch], 100):
            pairs = [(url, link) for url, html in zip(*(c.to_pylist() for c in part.columns)) if url for link in declared_links(url, html)]
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*pairs)], ["url", "target"])
