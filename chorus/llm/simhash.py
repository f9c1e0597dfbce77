"""Near-duplicate documents by SimHash: fingerprints that differ in few bits.

Fingerprints are compared bit-sliced: plane b holds bit b of 64 fingerprints per
machine word, so one XOR compares a fingerprint with 64 others at once. The
differing bits are added up in carry-save counters (again one word per counter
bit), and a block of 64 is abandoned as soon as every lane exceeds the radius.

Which fingerprints meet is decided by the pigeonhole principle: cut into
radius + 2 bands, two fingerprints within the radius agree on at least two bands.
Buckets that hold more than `crowded` fingerprints are cut again by the same rule
on their remaining bits, which bounds a bucket without losing a link.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chorus.llm.common import components, save, slices, with_keys

BITS = 64
SEED = 42
CROWDED = 4096
#: Pairs of a fingerprint and a block of 64 that are compared in one vectorised step.
STEP = 1 << 15


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked through fingerprints within `radius` bits.

    component_id is the smallest doc_id reachable over any number of links. A null,
    empty or blank text has fingerprint zero and is linked like any other. Rows that
    repeat a doc_id each return a row; a null doc_id stays null and gets the component of
    its fingerprint. Other columns are ignored. An empty table returns no rows.
    """
    prints = save(fingerprints(docs.select("doc_id", "text"), words), "fingerprints")
    groups = grouped(prints.select("print").distinct(), radius, crowded)
    smallest = prints.groupBy("print").agg(F.min("doc_id").alias("first")).join(groups, "print")
    smallest = smallest.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(groups.join(smallest, "root"), "print").select(
        F.col("doc_id").cast("long"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, words: int = 3, radius: int = 2, crowded: int = CROWDED) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: that of the smallest doc_id.

    Rows without doc_id come last; of rows with equal doc_id any one stays, the same in each run.
    """
    keyed = with_keys(docs)
    prints = save(fingerprints(keyed.select("doc_id", "_k1", "_k2", "text"), words), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_k1", "_k2")
    first = prints.groupBy("print").agg(F.min(order).alias("first"))
    groups = grouped(prints.select("print").distinct(), radius, crowded)
    stay = first.join(groups, "print").groupBy("root").agg(F.min("first").alias("first")).select("first._k1", "first._k2")
    return keyed.join(stay, ["_k1", "_k2"], "left_semi").dropDuplicates(["_k1", "_k2"]).select(*docs.columns)


def grouped(prints: DataFrame, radius: int, crowded: int) -> DataFrame:
    """(print, root): the smallest fingerprint reachable from each distinct one."""
    roots = components(links(prints, radius, crowded)).withColumnRenamed("node", "print")
    return prints.join(roots, "print", "left").select("print", F.coalesce("root", "print").alias("root"))


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """`docs` with `print`, the 64-bit fingerprint as a signed long, in place of its last column, the text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            *kept, text = batch.columns
            hashes = [shingle_hashes(text or b"", words) for text in text.to_pylist()]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(majority(hashes).view(np.int64))],
                                             [*batch.schema.names[:-1], "print"])

    schema = docs.drop("text").withColumn("print", F.lit(0).cast("long")).schema
    return docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(run, schema)


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 of each run of `size` lower-cased words, repeats included; a shorter text is one run."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    runs = zip(*(words[i:] for i in range(size))) if len(words) > size else [words]
    return np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)


def majority(hashes: list[np.ndarray]) -> np.ndarray:
    """Per list of hashes, the bits set in over half of them.

    Eight bits are counted at once, one in each byte of a word; runs of at most
    255 hashes keep a byte from overflowing.
    """
    sizes = np.array([len(h) for h in hashes])
    prints = np.zeros(len(hashes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return prints
    flat, sizes = np.concatenate(hashes), sizes[full]
    runs = -(-sizes // 255)
    first_run = np.cumsum(runs) - runs
    within = np.arange(runs.sum()) - np.repeat(first_run, runs)
    starts = np.repeat(np.cumsum(sizes) - sizes, runs) + 255 * within
    for bit in range(8):
        lanes = (flat >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(lanes, starts).view(np.uint8).reshape(-1, 8).astype(np.int64)
        set_bits = 2 * np.add.reduceat(sums, first_run, axis=0) > sizes[:, None]
        prints[full] |= np.ascontiguousarray(set_bits, np.uint8).view(np.uint64).ravel() << np.uint64(bit)
    return prints


def links(prints: DataFrame, radius: int, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `radius` bits of each other.

    Within a bucket only a spanning forest of the links is returned, not every pair.
    """
    masks = band_masks(range(BITS), radius)
    keyed = prints.select("print", F.explode(F.array(*map(F.lit, masks))).alias("mask")).withColumn(
        "key", F.col("print").bitwiseAND(F.col("mask")))
    full = keyed.groupBy("mask", "key").count().where(F.col("count") > crowded).select("mask", "key")
    finer = F.create_map(*(x for m in masks for x in (F.lit(m), F.array(*(
        F.lit(signed(unsigned(m) | unsigned(n))) for n in band_masks(
            [b for b in range(BITS) if not unsigned(m) >> b & 1], radius))))))
    split = keyed.join(full, ["mask", "key"], "left_semi").select(
        "print", F.explode(finer[F.col("mask")]).alias("mask")).withColumn(
        "key", F.col("print").bitwiseAND(F.col("mask")))
    buckets = keyed.join(full, ["mask", "key"], "left_anti").select("mask", "key", "print").union(
        split.select("mask", "key", "print"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mask, key, value in whole_buckets(batches):
            a, b = forest(mask, key, value, radius)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return buckets.repartition("mask", "key").sortWithinPartitions("mask", "key").mapInArrow(run, "a long, b long")


def band_masks(bits: Iterable[int], radius: int) -> list[int]:
    """Masks of each pair of bands, when the bits are cut into radius + 2 bands."""
    bands = np.array_split(list(bits), radius + 2)
    return [signed(sum(1 << int(b) for band in pair for b in band)) for pair in combinations(bands, 2)]


def signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def unsigned(x: int) -> int:
    return x % (1 << BITS)


def whole_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of sorted rows, cut only between buckets."""
    held: list[np.ndarray] = [np.empty(0, np.int64)] * 3
    for batch in batches:
        held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
        last = np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1]))
        if len(last):
            cut = last[-1] + 1
            yield [h[:cut] for h in held]
            held = [h[cut:] for h in held]
    if len(held[0]):
        yield held


def forest(mask: np.ndarray, key: np.ndarray, value: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For sorted buckets, links from each fingerprint to the first one of its group."""
    new = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])])
    sizes = np.diff(np.r_[new, len(key)])
    value = value[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    root = np.arange(len(value))
    for i, j in close_pairs(value.view(np.uint64), np.repeat(np.cumsum(sizes), sizes), radius):
        while len(i):
            low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
            np.minimum.at(root, high, low)
            while not np.array_equal(root, up := root[root]):
                root = up
            apart = root[i] != root[j]
            i, j = i[apart], j[apart]
    linked = np.flatnonzero(root != np.arange(len(root)))
    return value[linked], value[root[linked]]


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs i < j < ends[i] whose fingerprints differ in at most `radius` bits."""
    if not len(prints):
        return
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[:len(prints)] = prints
    planes = [np.packbits((padded >> np.uint64(b) & np.uint64(1)).astype(np.uint8), bitorder="little").view(np.uint64)
              for b in range(BITS)]
    row = np.arange(len(prints))
    blocks = (ends - 1) // 64 - row // 64 + 1
    done = np.cumsum(blocks)
    start = 0
    while start < len(prints):
        stop = max(start + 1, int(np.searchsorted(done, done[start] + STEP)))
        n = blocks[start:stop]
        i = np.repeat(row[start:stop], n)
        block = i // 64 + np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n)
        yield _compare(prints, planes, i, block, ends, radius)
        start = stop


def _compare(prints: np.ndarray, planes: list[np.ndarray], i: np.ndarray, block: np.ndarray, ends: np.ndarray,
             radius: int) -> tuple[np.ndarray, np.ndarray]:
    full = ~np.uint64(0)
    own = prints[i]
    counter = [np.zeros(len(i), np.uint64) for _ in range(radius.bit_length())]
    over = np.zeros(len(i), np.uint64)
    for b, plane in enumerate(planes):
        carry = plane[block] ^ (np.uint64(0) - (own >> np.uint64(b) & np.uint64(1)))
        for k, bits in enumerate(counter):
            counter[k], carry = bits ^ carry, bits & carry
        over |= carry
        if b % 8 == 7:
            alive = (over | _above(counter, radius)) != full
            if not alive.all():
                i, block, own, over = i[alive], block[alive], own[alive], over[alive]
                counter = [bits[alive] for bits in counter]
    near = ~(over | _above(counter, radius))
    at, lane = np.nonzero(np.unpackbits(near.view(np.uint8), bitorder="little").reshape(-1, 64))
    i, j = i[at], block[at] * 64 + lane
    keep = (j > i) & (j < ends[i])
    return i[keep], j[keep]


def _above(counter: list[np.ndarray], limit: int) -> np.ndarray:
    """Lanes whose counter, stored as one word per bit, is above the limit."""
    if not counter:
        return np.uint64(0)
    above, equal = np.zeros_like(counter[0]), np.full_like(counter[0], ~np.uint64(0))
    for k in reversed(range(len(counter))):
        if limit >> k & 1:
            equal &= counter[k]
        else:
            above |= equal & counter[k]
            equal &= ~counter[k]
    return above
