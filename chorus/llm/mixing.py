"""Mixing sources to target weights by repeating documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chorus.llm.common import WORD, save

WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = 3) -> DataFrame:
    """(source, source_size, target) from (source, size): the words each source should give.

    Sources by code point, null last, get the weights in turn and share the sum of all
    sizes. No target exceeds `most` times its source's size; what is cut off goes to the
    others by weight until none is above. That end is target = min(cap, share * weight)
    for one common share. With the sources in order of cap / weight and the first i at
    their caps, the rest's share rises while the next source is capped too and falls after,
    so the common share is the highest of these. The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    each = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.array(*(F.lit(float(w)) for w in weights))[turn])
            .withColumn("cap", most * F.col("source_size").cast("double")))
    ratio = F.col("cap") / F.col("weight")
    before = Window.orderBy(ratio, F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    capped, gone = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("cap", "weight"))
    every = Window.partitionBy()
    share = (F.sum("source_size").over(every) - capped) / (F.sum("weight").over(every) - gone)
    return each.withColumn("share", share).select(
        "source", "source_size", F.least("cap", F.max("share").over(every) * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = 3, seed: int = 0) -> DataFrame:
    """The documents with `copies`: how often the mix takes each.

    A source's rate is its target (see `source_targets`) over its size in words. A
    document is taken floor(rate) times, and once more when a number in [0, 1) hashed
    from its id, text and the seed is below the rate's fraction, so reruns agree and a
    copy needs no counter. A null text has no words; a null source is a source of its
    own. Repeated rows are taken alike. A source without words gets rate 0. Columns
    size, source_size, target and copies are added, or replaced if `docs` has them.
    """
    added = ["size", "source_size", "target", "copies"]
    docs = docs.drop(*added).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    # Drawn before the join, so that a query without the text does not carry it along.
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    # Written, so that Spark knows how few sources there are and need not gather a source's documents.
    targets = save(source_targets(docs.select("source", "size"), weights, most).withColumnRenamed("source", "_source"), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    more = (F.col("_draw") < rate - F.floor(rate)).cast("long")
    return (docs.withColumn("_draw", draw).join(targets, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("copies", (F.floor(rate) + more).cast("long"))
            .select(*docs.columns, "source_size", "target", "copies"))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Each row `copies` times, without the columns that `mix` added."""
    return (mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .drop("_copy", "size", "source_size", "target", "copies"))
