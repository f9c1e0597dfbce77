"""Helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.session import scratch_path

#: Code points that separate words; the white space that bytes.split() knows.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def save(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared folder and read it back.

    Later steps then start from files that outlive any executor, and nothing
    above the table runs twice.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_keys(docs: DataFrame) -> DataFrame:
    """`docs` with _k1 and _k2, a 128-bit hash of doc_id and text that joins rows whose ids are null or repeat."""
    return docs.withColumns({"_k1": F.xxhash64("doc_id", "text"), "_k2": F.xxhash64(F.lit(1), "doc_id", "text")})


def slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds what a task holds as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of edges (a, b): each node with the smallest node it reaches.

    Alternates two star steps: every node links its larger neighbours, then its
    smaller ones, to the smallest node it knows. The edges end as one star per
    component. Each round works on aggregates and joins keyed by node, so no task
    or driver ever holds a component. Nodes without an edge to another node are
    not returned.
    """
    links = save(edges.where("a <> b").select(F.greatest("a", "b").alias("high"),
                                              F.least("a", "b").alias("low")).distinct(), "links")
    before = None
    while (now := _digest(links)) != before:
        before = now
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select("low", "high"))
        nearest = both.groupBy("node").agg(F.min("other").alias("least"))
        large = (both.where("other > node").join(nearest, "node")
                 .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())
        nearest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(nearest, "high")
                 .select(F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                                           F.struct(F.col("low").alias("high"), F.col("least").alias("low"))))
                         .alias("link")).select("link.*").where("high <> low").distinct())
        links = save(small, "links")
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots)


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
