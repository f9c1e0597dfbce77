"""Token ids of whole texts."""

from __future__ import annotations

import json
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from chorus.llm.common import slices

#: Words whose ids a Python worker keeps; about 70 MB when full.
KEPT_WORDS = 300_000


def encode(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """`docs` with `ids`: the text's token ids and end_id, as little-endian unsigned 32-bit integers.

    `tokenizer` is the path of a tokenizers file that every executor can open. A null text is
    empty and gets end_id alone. A column named ids is replaced.
    """
    docs = docs.drop("ids")
    end = struct.pack("<I", end_id)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(tokenizer)
        for batch in slices(batches):
            ids = [encoder.ids(text or b"") + end for text in batch.column("_text").to_pylist()]
            kept = batch.drop_columns(["_text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(ids, pa.binary())], [*kept.schema.names, "ids"])

    schema = docs.drop("text").withColumn("ids", F.lit(b"")).schema
    return docs.withColumn("_text", F.col("text").cast("binary")).drop("text").mapInArrow(run, schema)


@lru_cache(maxsize=1)
def load(path: str) -> Encoder:
    """The encoder of a file; a worker keeps it, with its words, from task to task."""
    return Encoder(Tokenizer.from_file(path))


class Encoder(dict):
    """Ids of texts, and as a dict the ids of the words met so far.

    A tokenizer that drops white space and splits letters from other characters gives a text the
    ids of its words one after the other, so words are encoded once and looked up
    afterwards. Texts where neighbouring characters could matter (combining accents, special tokens) and
    all texts of other tokenizers are encoded whole.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.by_word = _by_word(tokenizer)
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        #: How the byte-level model writes the Latin letters beyond ASCII.
        self.latin = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x250)}

    def ids(self, text: bytes) -> bytes:
        # 0xCC and 0xCD begin the combining marks U+0300 to U+036F.
        if not self.by_word or b"<|" in text or b"\xcc" in text or b"\xcd" in text:
            return self.whole(text.decode())
        return b"".join(map(self.__getitem__, text.lower().split()))

    def whole(self, text: str) -> bytes:
        return _pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(b".,:;!?")
        if stem != word and stem[-1:].isalnum():
            return self[stem] + self[word[len(stem):]]
        if word.isalpha():
            ids = _pack([t.id for t in self.model.tokenize(word.decode())])
        else:
            text = word.decode()
            low = text.lower()
            if low.isalpha() and all(c.isascii() or "\xc0" <= c < "ɐ" for c in low):
                ids = _pack([t.id for t in self.model.tokenize(low.translate(self.latin))])
            else:
                ids = self.whole(text)
        if len(self) < KEPT_WORDS:
            self[word] = ids
        return ids


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _by_word(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer lower-cases, drops white space and splits letters from the rest."""
    rules = json.loads(tokenizer.to_str())
    steps = (rules["normalizer"] or {}).get("normalizers", [])
    split, *level = (rules["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
    return ([s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"] and split.get("type") == "Split"
            and split["behavior"] == "Removed" and split["invert"]
            and r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+" in split["pattern"].get("Regex", "")
            and [s["type"] for s in level] == ["ByteLevel"] and not level[0]["add_prefix_space"])
