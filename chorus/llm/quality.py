"""Quality rules per document, and verdicts on the hosts whose documents mostly fail them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.common import save, slices

#: A host's documents go when this part of those that would pass a rule elsewhere fail it there, after shrinking.
HOST_LIMIT = 0.5
SYMBOLS = b"#*$%&|<>"
#: Bytes that continue a code point in UTF-8.
CONTINUATION = bytes(range(0x80, 0xC0))
SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What counts as a failure. A document that fails one of BASE_RULES goes whatever its host.
BASE_RULES = {"short": "n_words < 50", "repetitive": "100 * n_repeat_words > 50 * n_words"}
BASE_FAILED = " or ".join(BASE_RULES.values())
RULES = BASE_RULES | {"symbols": "10 * n_symbols > word_chars"}


def judge(docs: DataFrame, host: str = "source", limit: float = HOST_LIMIT) -> DataFrame:
    """(doc_id, host, signals, base_failed, host_failed, kept), one row per document.

    The failures of each rule are counted per host. A host with few documents says little about
    itself, so its rate is shrunk towards that of all hosts: the hosts' rates, less what chance
    adds to their spread, give a beta distribution by its moments, and a host's rate is the mean
    of that prior updated with its own counts. host_failed: under some rule the share that passes is below 1 - `limit` of
    what it is over all hosts, so a rule that most documents fail everywhere condemns no host. kept: neither the
    document nor its host failed.

    A null text has no words and fails. Documents without a host are judged alone. Repeated rows each
    count and return a row. An empty table returns no rows. Other columns are ignored.
    """
    judged = save(measure(docs, host).withColumn("base_failed", F.expr(BASE_FAILED)),
                  "signals")
    failed = failing_hosts(judged, limit)
    return (judged.join(failed.withColumn("_failed", F.lit(True)), "host", "left")
            .withColumn("host_failed", F.coalesce("_failed", F.lit(False))).drop("_failed")
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
            .select("doc_id", "host", *SIGNALS, "base_failed", "host_failed", "kept"))


def keep_good(docs: DataFrame, host: str = "source", limit: float = HOST_LIMIT) -> DataFrame:
    """The rows of `docs` that `judge` keeps, with all their columns.

    The texts are measured twice, for the hosts and then to filter: that costs less than
    a shuffle in which every text meets its verdict.
    """
    failed = failing_hosts(save(measure(docs, host), "signals"), limit)
    whole = measure(docs.withColumn("_row", F.struct(*docs.columns)), host, "_row")
    return whole.where(f"not ({BASE_FAILED})").join(failed, "host", "left_anti").select("_row.*")


def measure(docs: DataFrame, host: str, *kept: str) -> DataFrame:
    """(doc_id, host, kept columns, signals): what the rules look at."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            *columns, texts = batch.columns
            found = [signals(text or b"") for text in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(c, pa.int64()) for c in zip(*found))],
                                             [*batch.schema.names[:-1], *SIGNALS])

    rows = docs.select(F.col("doc_id").cast("long"), F.col(host).cast("string").alias("host"), *kept,
                       F.col("text").cast("binary"))
    return rows.mapInArrow(run, rows.drop("text").withColumns({s: F.lit(0).cast("long") for s in SIGNALS}).schema)


def failing_hosts(judged: DataFrame, limit: float) -> DataFrame:
    """(host): those that fail a rule clearly more than the others."""
    hosts = judged.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), *(F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items()))
    moments = hosts.agg(F.count("*").alias("hosts"), F.avg(1 / F.col("n")).alias("chance"),
                        *(f(F.col(name) / F.col("n")).alias(f"{name}_{label}") for name in RULES
                          for f, label in ((F.avg, "mean"), (F.var_samp, "variance")))).first()
    worse = []
    for name in RULES:
        mean, variance = moments[f"{name}_mean"] or 0.0, moments[f"{name}_variance"] or 0.0
        weight = prior_weight(mean, variance, moments["chance"] or 1.0, moments["hosts"])
        worse.append((F.col(name) + mean * weight) / (F.col("n") + weight) > 1 - (1 - mean) * (1 - limit))
    # Written, so that Spark knows how few they are and need not move the documents to join them.
    return save(hosts.where(reduce(or_, worse)).select("host"), "failing-hosts")


def prior_weight(mean: float, variance: float, chance: float, hosts: int) -> float:
    """Pseudo-documents of the beta prior, from the mean and sample variance of the hosts' rates.

    Rates of n documents vary even where all hosts are alike. With a prior of weight w, mean m and
    `chance` as the average of 1 / n, the expected variance is m (1 - m) (1 + w * chance) / (1 + w),
    which is solved for w. Hosts that differ no more than by chance share one rate.
    """
    spread = mean * (1 - mean) + variance / max(hosts, 1)  # m (1 - m), without the error of the measured mean
    excess = variance - spread * chance
    return min(max((spread - variance) / excess, 1.0), 1e6) if excess > 1e-9 * spread else 1e6


def signals(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, and words in repeated runs of three."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), sum(map(len, words)) - (len(text) - len(text.translate(None, CONTINUATION))),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which occurs at least twice."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    n = len(number)
    pairs = ids[:-2] * n + ids[1:-1]
    if n >= 1 << 21:  # three numbers no longer fit 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs * n + ids[2:]
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    again = np.zeros(len(words), bool)
    for at in (order[:-1][same], order[1:][same]):
        for shift in range(3):
            again[at + shift] = True
    return int(np.count_nonzero(again))
