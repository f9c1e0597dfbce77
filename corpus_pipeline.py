"""A training corpus from raw documents: filter, dedupe, mix, pack.

STAGES lists the steps in order. Each is a function of (spark, docs, folder) that
returns a table; written as Parquet, it is the next step's `docs`. All but the last
keep the columns of documents.

    spark-submit corpus_pipeline.py FOLDER OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm import encoding, lines, mixing, packing, quality, simhash
from chorus.llm.common import save
from chorus.llm.queries import END_ID, SEQUENCE, documents, tokenizer_path


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, from hosts that mostly do."""
    return quality.keep_good(docs)


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document without the lines that an earlier one holds; those left empty go."""
    kept = lines.dedupe_lines(docs)
    return kept.where("n_dropped = 0 or trim(text) <> ''").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies."""
    return simhash.keep_first(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that the sources reach their target weights."""
    return mixing.repeat_rows(mixing.mix(docs)).select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 4096."""
    encoded = encoding.encode(docs.select("doc_id", "text"), tokenizer_path(), END_ID)
    return packing.pack(packing.cut(encoded, SEQUENCE), SEQUENCE)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", new_lines),
    ("near-duplicate documents", one_of_each),
    ("source mix", mixed_sources),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of a folder, each from the table the last one wrote."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
