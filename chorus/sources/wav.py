"""Facts from the first bytes of WAV files: sample rate, duration and the position a recorder stored."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

FACTS = "sample_rate long, block_align long, data_bytes long, position string"


def chunks(head: bytes | None) -> dict[bytes, bytes]:
    """RIFF chunks by id, as far as they are whole. Of `data` only its size is there, as the samples follow."""
    found: dict[bytes, bytes] = {}
    if not head or head[:4] != b"RIFF" or head[8:12] != b"WAVE":
        return found
    at = 12
    while at + 8 <= len(head):
        name, size = head[at:at + 4], struct.unpack_from("<I", head, at + 4)[0]
        if name == b"data":
            found[name] = head[at + 4:at + 8]
            break
        if at + 8 + size > len(head):
            break
        found[name] = head[at + 8:at + 8 + size]
        at += 8 + size + size % 2
    return found


def facts(head: bytes | None) -> tuple[int | None, int | None, int | None, str | None]:
    """Sample rate, bytes per sample of all channels, bytes of samples, and the text of the position."""
    found = chunks(head)
    rate = align = size = None
    if len(found.get(b"fmt ", b"")) >= 14:
        rate, align = struct.unpack_from("<I4xH", found[b"fmt "], 4)
    if b"data" in found:
        size = struct.unpack("<I", found[b"data"])[0]
    lines = (line.partition(":") for line in found.get(b"guan", b"").decode("utf-8", "replace").split("\n"))
    notes = {key.strip(): value.strip() for key, colon, value in lines if colon}
    return rate, align, size, notes.get("Loc Position")


def with_facts(files: DataFrame, head: str = "head") -> DataFrame:
    """`files` without their heads but with FACTS; null where the head does not tell."""
    rest = files.drop(head)
    names = [*rest.columns, *T.StructType.fromDDL(FACTS).names]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, heads = batch.columns
            found = zip(*map(facts, heads.to_pylist())) if batch.num_rows else [[]] * 4
            types = [pa.int64()] * 3 + [pa.string()]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, found, types)], names)

    schema = T.StructType([*rest.schema.fields, *T.StructType.fromDDL(FACTS).fields])
    return files.select(*rest.columns, head).mapInArrow(run, schema)
