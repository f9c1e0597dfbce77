"""Secrets in texts: fixed patterns, and a linear-chain conditional random field for what they miss.

The field tags every word as outside (O), beginning (B) or inside (I) a secret. It looks at the
word's shape (length, kinds of characters, how often they change), at the words around it
(names such as `token`, signs such as `=`) and at how much of the file looks like
code. It is trained on words that the patterns mark, in a bounded sample of windows, and on
made-up examples of further forms of keys and of what only looks like one (see `examples`). It
finds secrets of similar shape or setting that no pattern covers.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.common import save, slices

#: Pattern, the group that holds the secret, and its least length.
PATTERNS = {
    "assign": (re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I), 2, 12),
    "access": (re.compile(rb"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(rb"[0-9a-f]+"), 0, 16),
}
#: Windows of each sort (with and without secrets) that the field is trained on, and words on either side.
SAMPLE = 2000
AROUND = 12
LABELS = 3
OUT, BEGIN, INSIDE = range(LABELS)
KEPT_SHAPES = 200_000
#: Made-up windows that the field learns from besides those of the table.
EXAMPLES = 2000

EDGES = b"\"'`.,;:!?()[]{}<>="
#: A word's shape has 0 for digits, A for capitals and a for all other letters; signs stay.
SHAPES = bytes(ord("0") if chr(c).isdigit() and c < 0x80 else ord("A") if 65 <= c <= 90 else
               ord("a") if 97 <= c <= 122 or c >= 0x80 else c for c in range(256))
HEX = bytes(ord("x") if c in b"0123456789abcdef" else ord(" ") for c in range(256))
RUNS = re.compile(rb"0+|A?a+|A+")
NAMES = (b"passw", b"pwd", b"secret", b"token", b"key", b"auth", b"bearer", b"credential")
DIGIT = re.compile(rb"[0-9]")
SIGN = re.compile(rb"[\"']?(:=|=>|[:=])[\"']?")
#: How many values each attribute of a word's code has; see `describe`. The cue comes last.
ATTRIBUTES = {"length": 7, "digits": 3, "upper": 2, "lower": 2, "symbols": 2, "changes": 4, "cue": 4}
CODES = int(np.prod(list(ATTRIBUTES.values())))
FILES = 3


def scan(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, spans): the secrets of every text as array<struct<start, end, kind>>, ordered by start.

    start and end count code points, end exclusive. `kind` is a name of PATTERNS, whose matches are
    all kept, or `model` for what the field adds where no pattern matched. The field is trained on
    at most `sample` windows with marked words and as many without, those of smallest hash, and on
    EXAMPLES made-up ones, so it also works where the patterns mark nothing. A null or empty text has no spans. Repeated
    rows each return a row. An empty table returns no rows. Other columns are ignored.
    """
    field = train(windows(docs, sample) + examples())
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes()
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in slices(batches):
            texts = [text or b"" for text in batch.column(1).to_pylist()]
            found = [[m[:3] for m in matches(text)] for text in texts]
            if shared.value:
                for spans, text, more in zip(found, texts, shared.value.find(texts, codes)):
                    spans += [(a, b, "model") for a, b in more if not any(a < end and start < b for start, end, _ in spans)]
            rows = [[dict(zip(("start", "end", "kind"), span)) for span in points(text, spans)] for text, spans in zip(texts, found)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, spans array<struct<start: long, end: long, kind: string>>")


def matches(text: bytes) -> Iterator[tuple[int, int, str, int]]:
    """(start, end, kind, start of the secret itself) of all pattern matches that are long enough, in bytes."""
    low = text.lower()
    hints = {"assign": any(name in low for name in (b"passw", b"secret", b"token", b"apikey", b"api_key")),
             "access": b"AKIA" in text, "hex": b"x" * PATTERNS["hex"][2] in text.translate(HEX)}
    for kind, (pattern, group, least) in PATTERNS.items():
        if hints[kind]:
            for m in pattern.finditer(text):
                if m.end(group) - m.start(group) >= least:
                    yield m.start(), m.end(), kind, m.start(group)


def points(text: bytes, spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The spans in code points, by start and then in the order of the kinds."""
    if spans and not text.isascii():
        before = np.cumsum(np.r_[0, np.frombuffer(text, np.uint8) & 0xC0 != 0x80])
        spans = [(int(before[a]), int(before[b]), kind) for a, b, kind in spans]
    order = [*PATTERNS, "model"]
    return sorted(spans, key=lambda s: (s[0], order.index(s[2])))


def describe(shape: bytes) -> int:
    """The code of a word's shape: its attributes as one number."""
    core = shape.strip(EDGES)
    digits, capitals, small = (core.count(c) for c in (b"0", b"A", b"a"))
    values = (np.searchsorted((3, 7, 11, 15, 23, 39), len(core)), 0 if not digits else 1 if 4 * digits < len(core) else 2,
              capitals > 0, small > 0, len(core) > digits + capitals + small,
              np.searchsorted((1, 3, 6), len(RUNS.findall(core))), 2 if SIGN.fullmatch(shape) else 0)
    code = 0
    for value, size in zip(values, ATTRIBUTES.values()):
        code = code * size + int(value)
    return code


class Codes(dict):
    """Codes of the shapes met so far."""

    def __missing__(self, shape: bytes) -> int:
        code = describe(shape)
        if len(self) < KEPT_SHAPES:
            self[shape] = code
        return code

    def of(self, text: bytes) -> np.ndarray:
        """The code of each word. One that holds a name of secrets gets cue 1, or 3 if a sign ends it."""
        shapes = text.translate(SHAPES).split()
        codes = np.fromiter(map(self.__getitem__, shapes), np.int64, len(shapes))
        low = text.lower()
        if any(name in low for name in NAMES):
            for i, word in enumerate(low.split()):
                if any(name in word for name in NAMES):
                    codes[i] += (3 if word[-1:] in b":=" else 1) - codes[i] % ATTRIBUTES["cue"]
        return codes


def one_hot() -> np.ndarray:
    """The features of every code: each attribute, and length with digits and changes together."""
    sizes = list(ATTRIBUTES.values())
    values = dict(zip(ATTRIBUTES, np.unravel_index(np.arange(CODES), sizes)))
    joint = (values["length"] * 3 + values["digits"]) * 4 + values["changes"]
    return np.concatenate([*(np.eye(n)[values[name]] for name, n in ATTRIBUTES.items()), np.eye(7 * 3 * 4)[joint]], axis=1)


def file_kind(codes: np.ndarray) -> int:
    """0 to 2, by the share of words with digits or symbols inside."""
    _, digits, _, _, symbols, _, _ = np.unravel_index(codes, list(ATTRIBUTES.values()))
    return int(np.searchsorted((0.02, 0.2), np.mean((digits > 0) | (symbols > 0)))) if len(codes) else 0


def word_starts(text: bytes) -> np.ndarray:
    """Byte offsets of the words that split() returns."""
    raw = np.frombuffer(text, np.uint8)
    inside = (raw != 32) & ((raw < 9) | (raw > 13))
    return np.flatnonzero(inside & ~np.r_[False, inside[:-1]])


def windows(docs: DataFrame, sample: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(file kind, codes, labels) of the sampled windows of words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes()
        for batch in slices(batches):
            rows = []
            for text, draw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                secrets = sorted({(m[3], m[1]) for m in matches(text) if DIGIT.search(text, m[3], m[1])})
                if not secrets and draw % 16:
                    continue
                coded = codes.of(text)
                labels = np.zeros(len(coded), np.int64)
                centres = [draw // 16 % len(coded)] if len(coded) and not secrets else []
                if secrets:
                    starts = word_starts(text)
                    for a, b in secrets:
                        first, last = np.searchsorted(starts, (a, b - 1), side="right") - 1
                        if not labels[first]:
                            labels[first] = BEGIN
                        labels[first + 1:last + 1] = INSIDE
                        centres.append(first)
                for c in centres:
                    part = slice(max(0, c - AROUND), c + AROUND + 1)
                    rows.append((bool(secrets), file_kind(coded), coded[part].tolist(), labels[part].tolist()))
            if rows:
                types = [pa.bool_(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["marked", "file", "codes", "labels"])

    draws = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 30))
    # A match without digits may be a word by chance, so it is no example.
    found = docs.where("text is not null").select(F.col("text").cast("binary"), draws.alias("draw")).mapInArrow(
        run, "marked boolean, file int, codes array<long>, labels array<long>")
    found = save(found, "windows")
    draw = F.xxhash64("codes", "labels")
    picked = []
    for sort in (found.where("marked"), found.where("not marked")):
        # Thinned out by hash first: each task sends its smallest to the driver, which must not add up.
        thin = sort.where(F.pmod(draw, F.lit(max(1, sort.count() // (4 * sample)))) == 0)
        picked += thin.orderBy(draw, "codes", "labels", "file").limit(sample).collect()
    return [(row["file"], np.array(row["codes"]), np.array(row["labels"])) for row in picked]


def examples(count: int = EXAMPLES) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(file kind, codes, labels) of made-up windows, the same in every run.

    A third hold a key: letters and digits after a prefix and a sign, letters alone, letters and
    digits with signs, or several groups of capitals and digits. A third hold what is none: date-times,
    addresses, paths, names in programs, versions and numbers. The others are plain words.
    """
    rng, codes = random.Random(1), Codes()
    low, letters, digits = string.ascii_lowercase, string.ascii_letters, string.digits

    def draw(alphabet: str, least: int, most: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(least, most)))

    def plain(n: int) -> list[str]:
        return [rng.choice((str.lower, str.lower, str.lower, str.title))(draw(low, 1, 11)) + rng.choice(["", "", "", "", ",", "."]) for _ in range(n)]

    def moment() -> str:
        day = f"{rng.randint(1970, 2040)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
        return day + rng.choice("T ") + f"{rng.randint(0, 23):02}:{rng.randint(0, 59):02}:{rng.randint(0, 59):02}" + rng.choice(["", "Z", "+00:00", ".123456"])

    keys = [lambda: draw(low, 2, 5) + rng.choice("_-") + rng.choice(["", draw(low, 4, 4) + "_", draw(digits, 10, 12) + "-"]) + draw(letters + digits, 20, 40),
            lambda: draw(letters, 20, 40),
            lambda: draw(letters + digits + "+/", 24, 44),
            lambda: " ".join(draw(string.ascii_uppercase + digits, 5, 6) for _ in range(rng.randint(3, 5)))]
    others = [moment, moment,
              lambda: f"https://www.{draw(low, 4, 12)}.com/" + "/".join(draw(low, 3, 9) for _ in range(3)) + rng.choice(["", "?id=" + draw(digits, 2, 8)]),
              lambda: "/" + "/".join(draw(low, 3, 9) for _ in range(4)) + rng.choice(["", ".py", "2.txt"]),
              lambda: rng.choice("_-").join(draw(low, 2, 9) for _ in range(rng.randint(2, 5))) + rng.choice(["", "2", "()"]),
              lambda: "".join(draw(low, 3, 9).title() for _ in range(rng.randint(2, 4))),
              lambda: ".".join(draw(digits, 1, 3) for _ in range(rng.randint(2, 4))),
              lambda: " ".join(rng.choice([draw(digits, 1, 7), draw(string.ascii_uppercase, 2, 6)]) for _ in range(4))]
    made = []
    for i in range(count):
        before, after = plain(AROUND), plain(AROUND)
        if rng.random() < 0.5:
            before[-2:] = rng.choice([["token", "="], ["my", "key:"], ["the", "secret"], [draw(low, 3, 9), "="], [draw(low, 3, 9), "is"]])
        inner = rng.choice((keys, others)[i % 3])().split() if i % 3 < 2 else []
        labels = np.zeros(len(before) + len(inner) + len(after), np.int64)
        if i % 3 == 0:
            labels[len(before):len(before) + len(inner)] = [BEGIN] + [INSIDE] * (len(inner) - 1)
        made.append((rng.randrange(FILES), codes.of(" ".join(before + inner + after).encode()), labels))
    return made


@dataclass
class Field:
    """Scores of the labels for a word's own code and those of its neighbours, for the file, and of label pairs."""

    near: np.ndarray  # (place, code, label) with the places below
    file: np.ndarray
    steps: np.ndarray

    def scores(self, codes: np.ndarray, files: np.ndarray, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Scores of the labels for the words at some places; beyond the edges lies code 0."""
        padded = np.pad(codes, [(0, 0)] * (codes.ndim - 1) + [(2, 2)])
        n = codes.shape[-1]
        return sum(self.near[i][padded[..., 2 + shift:2 + shift + n][..., at]] for i, shift in enumerate(PLACES)) + self.file[files]

    def find(self, texts: list[bytes], codes: Codes) -> Iterator[list[tuple[int, int]]]:
        """Byte spans of the secrets in each text.

        O is certain where it leads by more than the steps on both sides could make up for. There
        the best path falls apart, so only the short runs between need the search. Most
        codes are certain next to whatever words, which one look at the code tells.
        """
        loss = (self.steps - self.steps[:, :1]).max(axis=0) + (self.steps - self.steps[:1]).max(axis=1)
        lead = self.near - self.near[..., :1]
        most = lead[0] + lead[1:].max(axis=1).sum(axis=0) + (self.file - self.file[:, :1]).max(axis=0) + loss
        doubtful = (most[:, 1:] > 0).any(axis=1)
        for text in texts:
            coded = codes.of(text)
            at = np.flatnonzero(doubtful[coded])
            spans: list[tuple[int, int]] = []
            if len(at):
                score = self.scores(coded, file_kind(coded), at)
                free = (score + loss > score[:, :1])[:, 1:].any(axis=1)
                at, score = at[free], score[free]
            if len(at):
                starts, last = word_starts(text), -1
                for run in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > 1) + 1):
                    best = viterbi(score[run], self.steps, at[run[0]] == 0, at[run[-1]] == len(coded) - 1)
                    for i, label in zip(at[run], best):
                        if label:
                            word = text[starts[i]:].split(None, 1)[0] if i + 1 == len(starts) else text[starts[i]:starts[i + 1]].rstrip()
                            core = word.strip(EDGES)
                            a = int(starts[i]) + word.find(core)
                            if label == INSIDE and last == i - 1 and spans:
                                spans[-1] = (spans[-1][0], a + len(core))
                            elif core:
                                spans.append((a, a + len(core)))
                            last = i
            yield spans


PLACES = (0, -1, -2, 1)


def viterbi(score: np.ndarray, steps: np.ndarray, first: bool, last: bool) -> list[int]:
    """The best labels of a run of words; O lies on either side unless the text ends there."""
    best = score[0] + (0 if first else steps[OUT])
    back = []
    for row in score[1:]:
        through = best[:, None] + steps
        back.append(through.argmax(axis=0))
        best = through.max(axis=0) + row
    path = [int((best + (0 if last else steps[:, OUT])).argmax())]
    for before in reversed(back):
        path.append(int(before[path[-1]]))
    return path[::-1]


def train(sample: list[tuple[int, np.ndarray, np.ndarray]], rounds: int = 80, penalty: float = 0.5) -> Field | None:
    """The field that makes the sampled labels most likely, by adaptive gradient steps; None without secrets."""
    if not any(labels.any() for _, _, labels in sample):
        return None
    n, width = len(sample), max(len(codes) for _, codes, _ in sample)
    codes, labels, there = (np.zeros((n, width), np.int64) for _ in range(3))
    files = np.array([kind for kind, _, _ in sample])
    for i, (_, c, y) in enumerate(sample):
        codes[i, :len(c)], labels[i, :len(c)], there[i, :len(c)] = c, y, 1
    hot, truth = one_hot(), np.eye(LABELS)[labels] * there[..., None]
    pairs = np.zeros((LABELS, LABELS))
    np.add.at(pairs, (labels[:, :-1], labels[:, 1:]), there[:, 1:])
    weights = [np.zeros((len(PLACES), hot.shape[1], LABELS)), np.zeros((FILES, LABELS)), np.zeros((LABELS, LABELS))]
    squares = [np.full_like(w, 1e-8) for w in weights]
    padded = np.pad(codes, ((0, 0), (2, 2)))
    for _ in range(rounds):
        field = Field(hot @ weights[0], weights[1], weights[2])
        marginals, steps = expect(field.scores(codes, files[:, None]), weights[2], there)
        miss = marginals - truth
        by_code = np.stack([np.stack([np.bincount(padded[:, 2 + s:2 + s + width].ravel(), miss[..., y].ravel(), CODES)
                                      for y in range(LABELS)], axis=1) for s in PLACES])
        by_file = np.stack([miss[files == k].sum(axis=(0, 1)) for k in range(FILES)])
        for w, square, slope in zip(weights, squares, (hot.T @ by_code, by_file, steps - pairs)):
            slope = slope + penalty * w
            square += slope ** 2
            w -= 0.5 * slope / np.sqrt(square)
    return Field(hot @ weights[0], weights[1], weights[2])


def expect(score: np.ndarray, steps: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the labels of each word, and expected label pairs, by forward and backward sums."""
    n, width, _ = score.shape
    local, move = np.exp(score - score.max(axis=2, keepdims=True)), np.exp(steps)
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, width):
        ahead[:, t] = (ahead[:, t - 1] @ move) * local[:, t]
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    for t in range(width - 2, -1, -1):
        after = (behind[:, t + 1] * local[:, t + 1]) @ move.T
        behind[:, t] = np.where(there[:, t + 1, None], after / after.sum(axis=1, keepdims=True), 1.0)
    both = ahead * behind
    marginals = both / both.sum(axis=2, keepdims=True) * there[..., None]
    joint = ahead[:, :-1, :, None] * move * (local * behind)[:, 1:, None, :]
    joint *= there[:, 1:, None, None] / joint.sum(axis=(2, 3), keepdims=True)
    return marginals, joint.sum(axis=(0, 1))
