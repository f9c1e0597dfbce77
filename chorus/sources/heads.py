"""The first bytes of many files, for headers that tell what a file holds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Enough for the header of a table, and for all that a recording holds before its samples.
HEAD_BYTES = 1 << 16


def read_heads(spark: SparkSession, folder: str, size: int = HEAD_BYTES, pattern: str = "*",
               compression: str | None = None) -> DataFrame:
    """(file, length, modification_time, head) of the files below a folder whose name fits; only their first bytes are read.

    A file that can't be opened has a null head. With `compression` "detect", files compressed according to their names are unpacked.
    """
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern).load(folder)
             .select(F.col("path").alias("file"), "length", "modificationTime"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = []
            for name in batch.column(0).to_pylist():
                try:
                    local = name.startswith("file:")
                    store, path = (fs.LocalFileSystem(), name[5:]) if local else fs.FileSystem.from_uri(quote(name, ":/"))
                    with store.open_input_stream(path, compression=compression) as file:
                        heads.append(file.read(size))
                except OSError:
                    heads.append(None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(heads, pa.binary())], ["file", "length", "modification_time", "head"])

    return found.repartition("file").mapInArrow(run, "file string, length long, modification_time timestamp, head binary")
