"""A manifest that proves which rows a dataset holds.

Every document is a leaf, and eight digests at a time hash to the one above, up to one root per language and then one
for the dataset. Aligned builders each take 8**3 neighbouring leaves and log their nodes in the order in which they
are complete, each parent right after its last child. So no log needs an index: a node's place in it follows from the
sizes of the subtrees before. The roots of the logs are the leaves of the next tier, until one is left.

    <path>/leaves                    tree, index, doc_id, leaf
    <path>/languages                 tree, index, language (a tree of scope 0), leaf (its root)
    <path>/logs/scope=S/tier=T       tree, block, size, height, log: 32 bytes a node

Scope 0 holds the languages' trees, scope 1 the tree above them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chorus.llm.common import save
from chorus.sources import storage

FANOUT, LEVELS = 8, 3
BLOCK = FANOUT ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LOG = "tree string, block long, size long, height int, log binary"
#: The one tree of scope 1.
TOP = "all"


def log_root() -> Column:
    """The last node of a log, which is over all its leaves."""
    return F.lower(F.hex(F.substring("log", -32, 32)))


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """Digest of a row: of each field its UTF-8 length, a colon and its text, or - if null."""
    text = (F.col(f).cast("string") for f in fields)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)).cast("binary"), 256)


def write_manifest(docs: DataFrame, path: str) -> None:
    """Write the manifest of `docs`, which has the columns FIELDS, to a new folder.

    Leaves lie by lang (null first) and doc_id (null first); rows with equal ids follow each other by digest, and equal
    rows are leaves of their own. Other columns are not covered. An empty table has a manifest without roots.
    """
    # A letter tells an empty lang from none, and keeps their order.
    tree = F.coalesce(F.concat(F.lit("l"), F.col("lang").cast("string")), F.lit(""))
    leaves = save(docs.select(tree.alias("tree"), F.col("doc_id").cast("long"), leaf_digest().alias("leaf")), "leaves")
    number(leaves, "doc_id", "leaf").write.parquet(f"{path}/leaves")
    spark = docs.sparkSession
    roots = _write_logs(spark.read.parquet(f"{path}/leaves"), path, 0)
    number(roots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("language"), "leaf"), "language").write.parquet(f"{path}/languages")
    _write_logs(spark.read.parquet(f"{path}/languages"), path, 1)


def number(rows: DataFrame, *order: str) -> DataFrame:
    """`rows` with `index`, from 0 within their tree in the given order.

    A tree may hold all rows: it is sorted over many tasks, and its part in each starts after those before.
    """
    task = F.shiftright("_row", 33)
    ordered = save(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("_row", F.monotonically_increasing_id()), "ordered").withColumn("_task", task)
    parts = ordered.groupBy("tree", "_task").agg(F.count("*").alias("n"), F.min("_row").alias("first"))
    earlier = Window.partitionBy("tree").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task and tree in it; written, so that Spark knows how few they are.
    shifts = save(parts.select("tree", "_task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")), "shifts")
    return ordered.join(shifts, ["tree", "_task"]).select(*rows.columns, (F.col("_row") + F.col("shift")).alias("index"))


def _write_logs(leaves: DataFrame, path: str, scope: int) -> DataFrame:
    """Log the trees over (tree, index, leaf), tier by tier; returns (tree, leaf) with their roots."""
    spark, tier, roots = leaves.sparkSession, 0, None
    while True:
        sizes = leaves.groupBy("tree").agg(F.count("*").alias("size"))
        rows = leaves.join(sizes, "tree").select("tree", F.floor(F.col("index") / BLOCK).alias("block"), "index", "leaf",
                                                 F.when(F.col("size") > BLOCK, LEVELS).alias("height"))
        place = f"{path}/logs/scope={scope}/tier={tier}"
        rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "index").mapInArrow(_build, LOG).write.parquet(place)
        logs = spark.read.schema(LOG).parquet(place)
        tops = logs.select("tree", F.col("block").alias("index"), log_root().alias("leaf"))
        split = logs.where("block > 0").select("tree").distinct()
        done = tops.join(split, "tree", "left_anti").select("tree", "leaf")
        roots = done if roots is None else roots.unionAll(done)
        if split.isEmpty():
            return roots
        leaves, tier = tops.join(split, "tree", "left_semi"), tier + 1


def _build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Logs of the blocks, from their leaves in order. A tree of several blocks sets their height."""
    at, leaves, height = None, [], None

    def close() -> pa.RecordBatch:
        levels = height or height_over(len(leaves))
        log = bytes.fromhex("".join(postorder(leaves, levels)))
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(
            [*at, len(leaves), levels, log], [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.binary()])],
            ["tree", "block", "size", "height", "log"])

    for batch in batches:
        for tree, block, _, leaf, given in zip(*(c.to_pylist() for c in batch.columns)):
            if (tree, block) != at:
                if at:
                    yield close()
                at, leaves, height = (tree, block), [], given
            leaves.append(leaf)
    if at:
        yield close()


def height_over(size: int) -> int:
    """Levels above so many leaves until one node is left."""
    height = 0
    while FANOUT ** height < size:
        height += 1
    return height


def parent(children: Iterable[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def postorder(leaves: list[str], height: int) -> list[str]:
    """All nodes over the leaves in the order in which they are complete."""
    log: list[str] = []
    open_runs: list[list[str]] = [[] for _ in range(height + 1)]

    def add(level: int, node: str) -> None:
        log.append(node)
        open_runs[level].append(node)
        if level < height and len(open_runs[level]) == FANOUT:
            close(level)

    def close(level: int) -> None:
        run, open_runs[level] = open_runs[level], []
        add(level + 1, parent(run))

    for leaf in leaves:
        add(0, leaf)
    for level in range(height):
        if open_runs[level]:
            close(level)
    return log


def position(level: int, index: int, size: int, height: int) -> int:
    """Place in the log of a node: those complete before it.

    With its last leaf, nodes up to its own level are complete as far as that leaf; higher ones only as far as the leaf before.
    """
    leaves = min((index + 1) * FANOUT ** level, size)
    return (sum(-(-leaves // FANOUT ** k) for k in range(level + 1))
            + sum((leaves - 1) // FANOUT ** k for k in range(level + 1, height + 1)) - 1)


class Log:
    """A log read back: the siblings of its nodes, and `above` those on the way from its root to the dataset's.

    Siblings are listed from the node up, before and after it in turn: one text of digests each.
    """

    def __init__(self, size: int, height: int, log: bytes, above: list[str]):
        self.size, self.height, self.log, self.above = size, height, log.hex(), above
        self.known: dict[tuple[int, int], list[str]] = {}

    def siblings(self, index: int, level: int = 0) -> list[str]:
        if level == self.height:
            return self.above
        if (found := self.known.get((level, index))) is None:
            first = index - index % FANOUT
            last = min(first + FANOUT, -(-self.size // FANOUT ** level))
            places = [64 * position(level, i, self.size, self.height) for i in range(first, last)]
            run = [self.log[p:p + 64] for p in places]
            found = ["".join(run[:index - first]), "".join(run[index - first + 1:]), *self.siblings(index // FANOUT, level + 1)]
            if level:  # the nodes below share it
                self.known[level, index] = found
        return found


def fold(digest: str, siblings: list[str]) -> str:
    """The root that a digest leads to with these siblings."""
    for before, after in zip(siblings[::2], siblings[1::2]):
        digest = parent([before, digest, after])
    return digest


def verify(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Check rows against the manifest at `path`; one row for each: (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified).

    `rows` has the columns FIELDS as somebody received them. Each is compared with the leaf of an equal row
    or, if there is none, with the first leaf of its doc_id. leaf, subroot and root are those of the manifest; folded_root is
    where the received row leads with the leaf's siblings, and verified tells whether that is the root.
    proof_sha256 is the hash of the siblings from the leaf up. A row whose doc_id the manifest lacks is not verified,
    and has null digests. Repeated rows are checked one by one; an empty table returns no rows.
    """
    leaves = spark.read.parquet(f"{path}/leaves")
    first = F.min(F.struct("tree", "index", "leaf"))
    claims = rows.select(F.col("doc_id").cast("long"), leaf_digest().alias("claimed"))
    equal = leaves.groupBy(F.col("leaf").alias("claimed")).agg(first.alias("equal"))
    named = leaves.groupBy(F.col("doc_id").alias("_id")).agg(first.alias("named"))
    claims = save(claims.join(equal, "claimed", "left").join(named, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
                  .select("doc_id", "claimed", F.coalesce("equal", "named").alias("at")).select("doc_id", "claimed", "at.*"), "claims")

    def prove(log: Log, index: int, doc_id: int, leaf: str, claimed: str) -> tuple:
        siblings = log.siblings(index)
        return doc_id, leaf, parent(siblings), fold(claimed, siblings)

    proofs = _each(claims.where("tree is not null"), _open_logs(spark, path, 0), ["doc_id", "leaf", "claimed"], prove,
                   {"doc_id": "long", "leaf": "string", "proof_sha256": "string", "folded_root": "string"})
    subroots = spark.read.parquet(f"{path}/languages").select(F.col("language").alias("tree"), F.col("leaf").alias("subroot"))
    tops = spark.read.schema(LOG).parquet(_tiers(path, 1)[-1]).select(log_root()).first()  # one row
    unknown = claims.where("tree is null").select("tree", "doc_id", "leaf")
    return (proofs.unionByName(unknown, allowMissingColumns=True).join(subroots, "tree", "left")
            .withColumn("root", F.when(F.col("leaf").isNotNull(), F.lit(tops[0] if tops else None).cast("string")))
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                    F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")))


def _tiers(path: str, scope: int) -> list[str]:
    """Folders with the logs of a scope, from the leaves up."""
    found = storage.partition_values(f"{path}/logs/scope={scope}", "tier")
    return [f"{path}/logs/scope={scope}/tier={t}" for t in sorted(map(int, found))]


def _open_logs(spark: SparkSession, path: str, scope: int) -> DataFrame:
    """The logs over the leaves of a scope, with `above`: siblings on the way from a log's root to that of the dataset.

    Goes down from the top tier, as the root of a log is a leaf of a log above.
    """
    siblings = lambda log, index, *tree: (*tree, log.siblings(index))
    if scope:
        ends = spark.createDataFrame([(TOP, [])], "tree string, above array<string>")
    else:
        ends = _each(spark.read.parquet(f"{path}/languages"), _open_logs(spark, path, 1), ["language"], siblings,
                     {"language": "string", "above": "array<string>"}).select(F.col("language").alias("tree"), "above")
    upper = None
    for folder in reversed(_tiers(path, scope)):
        logs = spark.read.schema(LOG).parquet(folder)
        if upper is None:
            upper = logs.join(ends, "tree")
        else:
            ways = _each(logs.select("tree", "block", F.col("block").alias("index")).withColumnRenamed("block", "name"), upper, ["name"],
                         siblings, {"block": "long", "above": "array<string>"})
            upper = (logs.join(ways, ["tree", "block"], "left").join(ends.withColumnRenamed("above", "_end"), "tree", "left")
                     .withColumn("above", F.coalesce("above", "_end")).drop("_end"))
        upper = save(upper, "open-logs")
    return upper


ARROW = {"long": pa.int64(), "string": pa.string(), "array<string>": pa.list_(pa.string())}


def _each(items: DataFrame, logs: DataFrame, columns: list[str], use: Callable[..., tuple], schema: dict[str, str]) -> DataFrame:
    """tree and what `use` returns for each item: it gets the item's log, its place there and its columns.

    A log comes to its task before its items, however many they are. Items without a log return nothing.
    """
    place = [F.col("tree"), F.floor(F.col("index") / BLOCK).alias("block"), (F.col("index") % BLOCK).alias("place")]
    rows = items.select(*place, *columns).unionByName(
        logs.select("tree", "block", F.lit(-1).cast("long").alias("place"), "size", "height", "log", "above"), allowMissingColumns=True)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, log = None, None
        for batch in batches:
            found = []
            for tree, block, index, *rest in zip(*(c.to_pylist() for c in batch.columns)):
                if index < 0:
                    at, log = (tree, block), Log(*rest[len(columns):])
                elif at == (tree, block):
                    found.append((tree, *use(log, index, *rest[:len(columns)])))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, ARROW[t]) for c, t in zip(zip(*found), ["string", *schema.values()])],
                                                 ["tree", *schema])

    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "place").mapInArrow(
        run, ", ".join(f"{c} {t}" for c, t in {"tree": "string", **schema}.items()))
