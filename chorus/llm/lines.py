"""Removal of lines that another document already holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.llm.common import SPACES, save

#: Lines that make up more than one in this many repeats are joined apart from the others; there are fewer than this.
COMMON = 1000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without outer white space and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACES))
    # lower() also changes other alphabets; translate() does not, but is slow.
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def dedupe_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """The documents, each line that several of them hold kept only in the first one.

    A line counts by its key (see `line_key`) when the key has at least `min_chars`
    code points and occurs in at least `min_docs` documents; then all its lines go,
    except in the smallest doc_id that holds it. The others stay as they are, in order.

    Returns all columns of `docs` with the new text (empty when no line stays), and
    n_lines and n_dropped. A null text is one empty line. Rows with equal doc_id count as
    one document; a row without doc_id takes no part and keeps its lines. An empty
    table returns no rows. Columns of `docs` named n_lines or n_dropped are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    body = F.xxhash64("text").alias("_body")  # rows may share a doc_id but not their lines
    key = line_key(F.col("line"))
    lines = (docs.where("doc_id is not null").select("doc_id", body, F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .where(F.length(key) >= min_chars)
             .select("doc_id", "_body", "pos", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")))
    shared = save(lines.groupBy("h1", "h2").agg(F.count_distinct("doc_id").alias("n"), F.min("doc_id").alias("first"))
                  .where(F.col("n") >= max(min_docs, 2)), "shared-lines")
    drops = (first_holders(lines, shared).where("doc_id > first")
             .groupBy("doc_id", "_body").agg(F.collect_list("pos").alias("_drops")))
    text = F.coalesce("text", F.lit(""))
    stay = lambda parts: F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "_drops")
    # The lines are an argument of transform(), not part of its function, so a text is split once and not for each line.
    rest = F.transform(F.array(F.split(text, "\n")), lambda parts: F.array_join(F.transform(stay(parts), lambda pos: parts[pos]), "\n"))[0]
    return (docs.withColumn("_body", body).join(drops, ["doc_id", "_body"], "left")
            .withColumn("n_lines", (F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1).cast("long"))
            .withColumn("n_dropped", F.coalesce(F.size(F.array_distinct("_drops")), F.lit(0)).cast("long"))
            .withColumn("text", F.when(F.col("_drops").isNull(), text).otherwise(rest))
            .select(*docs.columns, "n_lines", "n_dropped"))


def first_holders(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """`lines` with `first`, the first document that holds the line; null if no other does.

    A line that a large part of the documents holds would meet in one task. Such lines are few, so
    every task gets them, and their copies go to the join of the others under random keys.
    """
    often = shared.agg(F.sum("n")).first()[0] or 0
    common = shared.where(F.col("n") * COMMON > often).select("h1", "h2", F.col("first").alias("_common"))
    rest = shared.where(F.col("n") * COMMON <= often).select("h1", "h2", "first")
    spread = F.when(F.col("_common").isNull(), F.col("h1")).otherwise(F.xxhash64("doc_id", "pos"))
    return (lines.join(F.broadcast(common), ["h1", "h2"], "left").withColumn("h1", spread)
            .join(rest, ["h1", "h2"], "left").withColumn("first", F.coalesce("_common", "first")))
