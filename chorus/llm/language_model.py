"""A hashed maximum-entropy language model with class-factored softmax.

log P(text) is the sum over its tokens of log P(class | context) + log P(subclass | class, context)
+ log P(word | subclass, context).

Each factor is a softmax over at most WIDTH choices with the same features: the word before, the
words two and three places back (skips) and the pair of the last two. A feature is hashed
together with the class or subclass it chooses within, into one weight table that grows with the
training texts. The table is trained by gradient steps in every partition at once; after each
round the changes are averaged. Words with alike neighbours share classes.

A text is lower-cased (A-Z) and split at white space, and ends with one end token. The OWN most
frequent words are told apart by context. The others are first predicted by their last
three bytes, then have their smoothed share of the words that end alike. All words
the training texts do not hold are one more word per ending, with the count 0.

Every size here is a limit on the model, not on the data: all words are counted and all
training texts are learnt from.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.llm.common import save, slices

#: About how many of the most frequent words have counts that every worker holds; other words find theirs by a join.
DICTIONARY = 1 << 17
#: Of these, the words with features of their own. The rest have one of ENDINGS, by their spelling.
OWN = 3 << 10
ENDINGS = 1 << 10
UNITS = OWN + ENDINGS
#: Choices of one softmax; LEVELS of them lead to every unit, so WIDTH ** LEVELS == UNITS.
WIDTH, LEVELS = 16, 3
#: Frequent words that, as neighbours, tell the classes apart.
ANCHORS = 64
#: The weight table has at least 2 ** SLOTS[0] rows, and grows with the root of the training tokens to 2 ** SLOTS[1],
#: which every worker can hold.
SLOTS = 14, 18
#: Training tokens per task for each row of that table, so that the changes sent on stay smaller than the texts.
TOKENS_PER_SLOT = 32
#: Tasks that add up what the others have learnt.
PIECES = 64
ROUNDS = 2
RATE = 0.3
#: Tokens per gradient step.
STEP = 1 << 16
#: Tokens whose arrays fit a processor's cache.
BLOCK = 1 << 12
SMOOTH = 0.1
#: Highest activation of a choice; its exponential must fit 32 bits.
LARGEST = 80
END = b""
BACK = 3


@dataclass
class Model:
    """The tree of classes over the units, and the weights of its softmaxes."""

    choices: np.ndarray  # per level and unit: the choice that leads to it
    nodes: np.ndarray  # per level and unit: the class in which that choice is made
    bias: np.ndarray  # per class: the logarithms of its choices' totals
    totals: np.ndarray  # per unit: log10 of its words' smoothed counts
    weights: np.ndarray

    def slots(self, context: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Rows of the weight table for each token's features within a class."""
        mixed = (context + (nodes << 40)[:, None]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(65 - len(self.weights).bit_length())).astype(np.int64)

    def logits(self, slots: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        found = np.take(self.bias, nodes, axis=0)
        for start in range(0, len(found), BLOCK):
            part = found[start:start + BLOCK]
            for column in slots[start:start + BLOCK].T:
                part += np.take(self.weights, column, axis=0)
        return np.minimum(found, LARGEST, out=found)

    def log10(self, context: np.ndarray, units: np.ndarray) -> np.ndarray:
        """log10 of P(unit | context) / total(unit) for tokens; the word's count is left to add."""
        found = -self.totals[units]
        for start in range(0, len(units), BLOCK):
            part = slice(start, start + BLOCK)
            for choices, nodes in zip(self.choices, self.nodes):
                node, chosen = nodes[units[part]], choices[units[part]]
                logits = self.logits(self.slots(context[part], node), node)
                norm = np.log(np.exp(logits).sum(axis=1))
                found[part] += (logits[np.arange(len(chosen)), chosen] - norm) / np.log(10)
        return found


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every text.

    The model learns from the rows where `held_out` is false. base_score is the log10
    probability under smoothed word counts alone: sum of log10((c + 0.1) / (N + 0.1 (V + 1))), c
    being the token's count, N all and V the distinct training tokens; n_known counts tokens
    with c > 0.

    A null text is empty and holds the end token alone. A null in `held_out` counts as true.
    Repeated rows are learnt from and scored one by one. Without any training text all words are
    unknown. An empty table returns no rows. Other columns are ignored.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                       F.coalesce(held_out, F.lit(True)).alias("held_out"), F.col("text").cast("binary"))
    counts = save(count_words(docs.where("not held_out")), "word-counts")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = int(size[0]), int(size[1])
    frequent = counts
    if distinct > DICTIONARY:  # by a threshold, for a limit would gather the words of all tasks in one
        frequent = counts.where(F.col("n") > counts.approxQuantile("n", [1 - DICTIONARY / distinct], 1e-4)[0])
    known = frequent.orderBy(F.desc("n"), "word").toArrow()
    words = Dictionary(known.column("word").to_pylist(), known.column("n").to_numpy())
    encoded = save(encode(docs, words), "encoded")
    model = train(encoded, words, counts, tokens)
    scored = apply(encoded, model)
    rest = (encoded.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.count("n").alias("rare_known"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("rare_log")))
    total = float(np.log10(tokens + SMOOTH * (distinct + 1)))
    logs = F.col("log_counts") + F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (logs - F.col("n_tokens") * total).alias("base_score"),
        (logs + F.col("context_log")).alias("score"))


class Dictionary:
    """The most frequent words with their counts and feature units, by falling count."""

    def __init__(self, words: list[bytes], counts: np.ndarray):
        self.words, self.counts = words, counts
        self.units = np.array([i if i < OWN else ending(w) for i, w in enumerate(words)], np.uint16)


def ending(word: bytes) -> int:
    return OWN + zlib.crc32(word[-3:]) % ENDINGS


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, the end token included."""

    def table(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                                          ["word", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in slices(batches):
            found[END] += batch.num_rows
            for text in batch.column(0).to_pylist():
                found.update((text or b"").lower().split())
            if len(found) > 300_000:
                yield table(found)
                found = Counter()
        if found:
            yield table(found)

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def encode(docs: DataFrame, words: Dictionary) -> DataFrame:
    """Texts as feature units, with what the dictionary knows of their counts and the words it lacks."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        place = {w: i for i, w in enumerate(words.words)}
        units, logs = np.append(words.units, np.uint16(0)), np.append(np.log10(words.counts + SMOOTH), 0.0)
        for batch in slices(batches):
            rows = []
            for text in batch.column(3).to_pylist():
                split = [*(text or b"").lower().split(), END]
                at = np.fromiter(map(place.get, split, repeat(-1)), np.int64, len(split))
                unit, missing = units[at], np.flatnonzero(at < 0)
                rare = [split[i] for i in missing]
                unit[missing] = [ending(w) for w in rare]
                rows.append((len(split), len(split) - len(rare), float(logs[at].sum()), unit.tobytes(), rare))
            types = [pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.list_(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                ["row", "doc_id", "held_out", "n_tokens", "n_known", "log_counts", "units", "rare"])

    return docs.mapInArrow(run, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, "
                                "log_counts double, units binary, rare array<binary>")


def train(encoded: DataFrame, words: Dictionary, counts: DataFrame, tokens: int) -> Model:
    low, high = SLOTS
    slots = 1 << min(max(round(np.log2(64 * np.sqrt(tokens + 1))), low), high)
    texts = encoded.where("not held_out").coalesce(-(-tokens // (TOKENS_PER_SLOT * slots)) or 1)
    anchor = np.full(UNITS, ANCHORS - 1)
    anchor[:ANCHORS - 1] = np.arange(ANCHORS - 1)

    def neighbours(batches: Iterable[np.ndarray]) -> np.ndarray:
        """Counts of (unit, anchor among the three words before), and the units' own counts last."""
        found = np.zeros((UNITS, ANCHORS + 1), np.int64)
        for flat, at in batches:
            unit = flat[at].astype(np.int64)
            found[:, -1] += np.bincount(unit, minlength=UNITS)
            for back in range(1, BACK + 1):
                found[:, :-1] += np.bincount(unit * ANCHORS + anchor[flat[at - back]],
                                             minlength=UNITS * ANCHORS).reshape(UNITS, ANCHORS)
        return found

    found = total(texts, neighbours, np.zeros((UNITS, ANCHORS + 1), np.int64))
    # Distinct words per unit, for the smoothing of their counts; each ending has one more for unknown words.
    spelt = F.pmod(F.crc32(F.expr("substring(word, greatest(length(word) - 2, 1), 3)")), F.lit(ENDINGS))
    every = counts.groupBy(spelt.cast("int").alias("ending")).count().toPandas()
    distinct = np.zeros(UNITS)
    distinct[OWN:] = 1
    distinct[OWN + every["ending"].to_numpy(np.int64)] += every["count"]
    for unit, word in enumerate(words.words[:OWN]):
        distinct[unit] = 1
        distinct[ending(word)] -= 1
    sizes = found[:, -1] + SMOOTH * distinct
    model = plant(arrange(found[:, :-1], found[:, -1]), sizes, slots)
    for turn in range(ROUNDS):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def steps(batches: Iterable[np.ndarray]) -> np.ndarray:
            return learn(shared.value, batches)

        part = texts.where(F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == turn)
        change = total(part, steps, np.zeros((len(model.weights), WIDTH + 1), np.float32))
        model = replace(model, weights=model.weights + change[:, :-1] / np.maximum(change[:, -1:], 1))
    return model


def plant(order: np.ndarray, sizes: np.ndarray, slots: int) -> Model:
    """An untrained model, which gives each unit its share of all sizes whatever the context."""
    place = np.empty(UNITS, np.int64)
    place[order] = np.arange(UNITS)
    leaves = np.empty(UNITS)
    leaves[place] = sizes
    choices, nodes, bias, first = [], [], [], 0
    for level in range(LEVELS):
        below = WIDTH ** (LEVELS - level - 1)
        choices.append(place // below % WIDTH)
        nodes.append(first + place // below // WIDTH)
        found = leaves.reshape(-1, WIDTH, below).sum(axis=2)
        bias.append(found / np.maximum(found.sum(axis=1, keepdims=True), 1e-20))
        first += len(bias[-1])
    return Model(np.array(choices), np.array(nodes), np.log(np.maximum(np.concatenate(bias), 1e-20)).astype(np.float32),
                 np.log10(np.maximum(sizes, 1e-20)), np.zeros((slots, WIDTH), np.float32))


def total(texts: DataFrame, work: Callable[[Iterable], np.ndarray], nothing: np.ndarray) -> np.ndarray:
    """The sum of the arrays that `work` makes of each partition.

    Their rows are dealt to PIECES tasks, each of which adds up its own, so every array is sent on only once.
    """
    kind = nothing.dtype

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, piece in enumerate(np.array_split(work(map(contexts, slices(batches))).astype(kind), PIECES)):
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([piece.tobytes()], pa.binary())], ["piece", "sum"])

    pieces = texts.select("units").mapInArrow(run, "piece int, sum binary").rdd.map(lambda row: (row[0], np.frombuffer(row[1], kind)))
    whole = nothing.copy()
    parts = np.array_split(whole, PIECES)
    for number, found in pieces.reduceByKey(np.add, PIECES).collect():
        parts[number][:] = found.reshape(parts[number].shape)
    return whole


def contexts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Units of all texts, each after BACK end tokens, and the places of its own tokens."""
    texts = [np.frombuffer(x.as_py(), np.uint16) for x in batch.column(0)]
    flat = np.concatenate([x for text in texts for x in (np.zeros(BACK, np.uint16), text)] or [np.zeros(0, np.uint16)])
    own = np.ones(len(flat), bool)
    starts = np.cumsum([0] + [len(t) + BACK for t in texts[:-1]]) if texts else np.zeros(0, np.int64)
    for back in range(BACK):
        own[starts + back] = False
    return flat, np.flatnonzero(own)


def features(flat: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Numbers of each token's features: one per word back, and the pair of the last two."""
    back = [flat[at - i].astype(np.int64) for i in range(1, BACK + 1)]
    return np.stack([*(b + i * UNITS for i, b in enumerate(back)), (BACK + back[0]) * UNITS + UNITS + back[1]], axis=1)


def learn(model: Model, batches: Iterable) -> np.ndarray:
    """Adaptive gradient steps over texts: change times tokens seen for each weight row, and the tokens seen."""
    before, model = model.weights, replace(model, weights=model.weights.copy())
    squares = np.ones(before.shape, np.float32)
    seen = np.zeros(len(before), np.float32)
    place = np.empty(len(before), np.int64)
    for context, target in joined(batches):
        for choices, nodes in zip(model.choices, model.nodes):
            slots = model.slots(context, nodes[target])
            slope = np.exp(model.logits(slots, nodes[target]))
            slope /= slope.sum(axis=1, keepdims=True)
            slope[np.arange(len(target)), choices[target]] -= 1
            used = np.zeros(len(before), bool)
            used[slots] = True
            used = np.flatnonzero(used)
            place[used] = np.arange(len(used))
            rows = place[slots.T].ravel()
            push, spread = np.empty((WIDTH, len(used)), np.float32), np.empty(slots.T.shape)
            for choice, column in enumerate(np.ascontiguousarray(slope.T)):
                spread[:] = column
                push[choice] = np.bincount(rows, spread.ravel())
            push = np.ascontiguousarray(push.T)
            seen[used] += np.bincount(rows)
            sums = np.take(squares, used, axis=0)
            sums += push * push
            squares[used] = sums
            push *= RATE
            push /= np.sqrt(sums, out=sums)
            model.weights[used] -= push
    return np.column_stack([(model.weights - before) * seen[:, None], seen])


def joined(batches: Iterable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and units of STEP tokens at a time, across batches."""
    held, size = [], 0
    for flat, at in batches:
        for start in range(0, len(at), STEP):
            part = at[start:start + STEP]
            held.append((features(flat, part), flat[part]))
            size += len(part)
            if size >= STEP:
                yield tuple(map(np.concatenate, zip(*held)))
                held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def arrange(neighbours: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All units, those with alike neighbours together: halved again and again along the line on which they differ most."""
    neighbours = neighbours[:, :-1]  # the last column counts the words that are no anchors
    share = neighbours.sum(axis=0) / max(neighbours.sum(), 1)
    points = np.sqrt((neighbours + 10 * share) / (neighbours.sum(axis=1, keepdims=True) + 10))
    order, spans = np.arange(len(points)), [(0, len(points))]
    while spans:
        start, end = spans.pop()
        own = order[start:end]
        weight = counts[own] + 1e-9
        away = points[own] - weight @ points[own] / weight.sum()
        line = np.linalg.eigh((away * weight[:, None]).T @ away)[1][:, -1]
        order[start:end] = own[np.argsort(away @ line, kind="stable")]
        if end - start > WIDTH:
            spans += [(start, (start + end) // 2), ((start + end) // 2, end)]
    return order


def apply(encoded: DataFrame, model: Model) -> DataFrame:
    """The encoded rows with context_log, the model's part that does not depend on the word's own count."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            flat, at = contexts(batch)
            logs = shared.value.log10(features(flat, at), flat[at])
            starts = np.cumsum([0, *batch.column(3).to_pylist()[:-1]])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(np.add.reduceat(logs, starts))],
                                             [*batch.schema.names[1:], "context_log"])

    return encoded.select("units", "row", "doc_id", "n_tokens", "held_out", "n_known", "log_counts").mapInArrow(
        run, "row long, doc_id long, n_tokens long, held_out boolean, n_known long, log_counts double, context_log double")
