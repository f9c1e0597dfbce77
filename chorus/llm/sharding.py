"""Shards under a byte limit by extendible hashing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.common import save

#: Hash bits that one aggregation resolves at most; it returns up to 2**STEP cells per bucket it splits.
STEP = 20
#: Bits that the first aggregation looks at beyond those an even split needs.
SPARE = 4
#: Bits of the key's hash, then as many that tell apart rows with equal keys.
KEY_BITS = 60
ADDED = ["bytes", "shard", "depth", "shard_bytes"]


def shard(docs: DataFrame, max_bytes: int, key: str = "doc_id") -> DataFrame:
    """The rows of `docs` with bytes, shard, depth and shard_bytes: each with the shard it belongs to.

    All rows start in one bucket. A bucket over `max_bytes` of text splits on the next bit of the
    key's hash, and only such buckets do; `shard` is the hash prefix as a string of 0 and 1 (empty
    when everything fits) and `depth` its length, so the distinct shards are the directory: a
    key belongs to the one shard that starts its hash.

    One aggregation by a few more bits than an even split needs finds nearly all splits at once: the sums of a
    cell's prefixes are the sizes of the buckets it passes through, and its shard is the shortest prefix that fits.
    Buckets still too large after those bits go on with the next 20. Rows with one key share its whole
    hash; when they alone exceed the limit they split on bits of their position in the table.
    A single row above the limit gets a shard of its own as far as the bits tell it apart.

    A null text has 0 bytes, a null key hashes like any value, and repeated rows are
    sharded one by one. An empty table returns no rows. Columns named like the added ones are
    replaced; all others stay, so the shards can be written from the result.

    The search handles keys and sizes alone. The rows meet their shards by a number of
    their own, so a frequent key is no burden to any one task.
    """
    spread = [F.xxhash64(F.col(key)), F.xxhash64(F.lit("row"), F.monotonically_increasing_id())]
    bits = F.concat(*(F.substring(F.lpad(F.bin(h), 64, "0"), 1, KEY_BITS) for h in spread))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    kept = [c for c in docs.columns if c not in ADDED]
    rows = save(docs.select(*kept, size.alias("bytes"), bits.alias("_bits"), F.monotonically_increasing_id().alias("_row")),
                "shard-rows")
    rest = rows.select("_row", "bytes", F.col("_bits").alias("bits"))
    done, start = [], 0
    total = rest.agg(F.sum("bytes")).first()[0] or 0
    end = min((total // max(max_bytes, 1)).bit_length() + SPARE, STEP)
    while True:
        cells = rest.groupBy(F.substring("bits", 1, end).alias("cell")).agg(F.sum("bytes").alias("bytes"))
        prefixes = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("depth"))
        sums = prefixes.groupBy(F.expr("substring(cell, 1, depth)").alias("shard"), "depth").agg(
            F.sum("bytes").alias("shard_bytes"))
        last = end == 2 * KEY_BITS
        fits = sums.where((F.col("shard_bytes") <= max_bytes) | (F.lit(last) & (F.col("depth") == end)))
        found = (prefixes.drop("bytes").withColumn("shard", F.expr("substring(cell, 1, depth)"))
                 .join(fits, ["shard", "depth"]).groupBy("cell")
                 .agg(F.min(F.struct("depth", "shard", "shard_bytes")).alias("to")))
        placed = rest.withColumn("cell", F.substring("bits", 1, end)).join(found, "cell", "left")
        done.append(placed.where("to is not null").select("_row", "to.shard", "to.depth", "to.shard_bytes"))
        if last:
            break
        rest = save(placed.where("to is null").select("_row", "bytes", "bits"), "shard-rest")
        if rest.isEmpty():
            break
        start, end = end, min(end + STEP, 2 * KEY_BITS)
    places = done[0]
    for more in done[1:]:
        places = places.unionAll(more)
    return rows.join(places, "_row").select(*kept, *ADDED)
