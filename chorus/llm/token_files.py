"""Token ids on disk, bit-packed in blocks.

A token table is a Parquet table with one row per block. A block holds the ids of whole
documents, in doc_id order, each id in the fewest bits that fit the vocabulary:

part, block      order of the blocks: by part, then by number
start            ids of the part before this block
doc_ids, sizes   the block's documents and how many ids each has
ids              the packed ids; id i occupies bits i * width to (i + 1) * width, lowest first

Parquet gives atomic commits and any storage Spark can reach, and its statistics find the blocks
of a range of documents; within a block the sizes give a document's bits, so one
document is unpacked without the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chorus.llm.encoding import encode, load

#: Ids after which a block ends with the document at hand.
BLOCK_IDS = 1 << 16
BLOCKS = "part int, block int, start long, first_doc long, last_doc long, width int, doc_ids array<long>, sizes array<long>, ids binary"


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Unsigned 32-bit ids at `width` bits each."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8), bitorder="little").reshape(-1, 32)
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack_ids(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids start to stop of a block."""
    first = start * width // 8
    raw = np.frombuffer(packed, np.uint8, -(-stop * width // 8) - first, first)
    skip = start * width - first * 8
    bits = np.unpackbits(raw, bitorder="little")[skip:skip + (stop - start) * width]
    whole = np.zeros((stop - start, 32), np.uint8)
    whole[:, :width] = bits.reshape(-1, width)
    return np.packbits(whole, bitorder="little").view("<u4")


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode all texts and write them as a token table in ascending doc_id order.

    A null text is empty, so it holds end_id alone. Documents without doc_id come first and rows
    with equal doc_id follow each other by text. Other columns are ignored; an empty table writes no block.
    """
    width = max(load(tokenizer).tokenizer.get_vocab_size() - 1, end_id, 1).bit_length()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, start = TaskContext.get().partitionId(), 0, 0
        names, ids, held = [], [], 0

        def close() -> pa.RecordBatch:
            sizes = [len(x) // 4 for x in ids]
            known = [n for n in names if n is not None]
            row = [part, block, start, min(known, default=None), max(known, default=None), width, names, sizes,
                   pack_ids(np.frombuffer(b"".join(ids), "<u4"), width)]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()),
                     pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], list(columns))

        for batch in batches:
            for name, x in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                ids.append(x.as_py())
                held += len(ids[-1]) // 4
                if held >= BLOCK_IDS:
                    yield close()
                    block, start = block + 1, start + held
                    names, ids, held = [], [], 0
        if ids:
            yield close()

    columns = [c.split()[0] for c in BLOCKS.split(", ")]
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encode(ordered, tokenizer, end_id).mapInArrow(run, BLOCKS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """(doc_id, start, ids) of a token table, or of its documents from `first` to `last`.

    start counts the ids of all documents before; ids are little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    if first is not None:
        blocks = blocks.where(F.col("last_doc") >= first)
    if last is not None:
        blocks = blocks.where(F.col("first_doc") <= last)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                wanted = [i for i, d in enumerate(row["doc_ids"]) if (first is None or d is not None and d >= first)
                          and (last is None or d is not None and d <= last)]
                if not wanted:
                    continue
                low, high = int(starts[wanted[0]]), int(ends[wanted[-1]])
                ids = unpack_ids(row["ids"], row["width"], low, high)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(wanted), pa.int32()),
                     pa.array([row["doc_ids"][i] for i in wanted], pa.int64()),
                     pa.array([row["start"] + int(starts[i]) for i in wanted], pa.int64()),
                     pa.array([ids[starts[i] - low:ends[i] - low].tobytes() for i in wanted], pa.binary())],
                    ["part", "doc_id", "within", "ids"])

    documents = blocks.mapInArrow(run, "part int, doc_id long, within long, ids binary")
    return documents.join(parts, "part").select("doc_id", (F.col("base") + F.col("within")).alias("start"), "ids")
