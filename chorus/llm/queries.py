"""The corpus operators applied to the tables of a folder with production settings.

Each function takes (spark, folder) and returns its result for the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm import encoding, language_model, lines, mixing, packing, quality, secret_spans, sharding, simhash, token_files, topk, url_filter
from chorus.session import scratch_path

#: Sequence length of the training runs, and the id that ends a document.
SEQUENCE = 4096
END_ID = 1
SHARD_BYTES = 64 << 20
#: Host, path and action of the crawl's rules.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors by inner product for every hundredth vector, on components in 1/1024."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("e")).where(
        F.forall("e", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))).select(
        "vec_id", F.transform("e", lambda x: F.floor(x * 1024).cast("long")).alias("vector"))
    return topk.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(documents(spark, folder), words=3, radius=2)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many of its lines go as repeats of other documents, and a hash of what stays."""
    kept = lines.dedupe_lines(documents(spark, folder), min_chars=10, min_docs=2)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token table, read it back, and return each one's place and checksum."""
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(documents(spark, folder), path, tokenizer_path(), END_ID)
    return token_files.read_tokens(spark, path).select("doc_id", "start", *checksum())


def checksum() -> list:
    return [F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")]


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each with its shard, when no shard may hold more than 64 MiB of text."""
    return sharding.shard(documents(spark, folder), SHARD_BYTES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies when all are packed into sequences of 4096 tokens."""
    pieces = packing.cut(encoding.encode(documents(spark, folder).select("doc_id", "text"), tokenizer_path(), END_ID), SEQUENCE)
    sums = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(sums, SEQUENCE)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality signals of every document, and whether it and its host pass the rules."""
    return quality.judge(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return mixing.mix(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every text under a model that learns from nine tenths of them."""
    tenth = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(10))
    return language_model.score(documents(spark, folder), held_out=tenth == 0)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every text: counts and a hash of the pattern matches, and all spans with the model's."""
    spans = secret_spans.scan(documents(spark, folder))
    text = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    by_pattern = F.filter("spans", lambda s: s["kind"] != "model")
    return spans.select(
        "doc_id", *(F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
                    for kind in secret_spans.PATTERNS),
        F.sha2(F.array_join(F.transform(by_pattern, text), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", text), ",").alias("spans"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the crawl keeps, by rules for their urls and for other addresses of the same page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_filter.judge(spark.read.parquet(f"{folder}/pages.parquet"), rules)
