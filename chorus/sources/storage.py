"""Small files and folder listings on any storage Spark can write to (local, HDFS, object stores)."""

from __future__ import annotations

import json
import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext


def _open(path: str) -> tuple:
    """Hadoop's path and file system for a plain path or a URI."""
    context = SparkContext.getOrCreate()
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(context._jsc.hadoopConfiguration())


def exists(path: str) -> bool:
    place, files = _open(path)
    return files.exists(place)


def names(folder: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    place, files = _open(folder)
    return sorted(s.getPath().getName() for s in files.listStatus(place)) if files.exists(place) else []


def usage(folder: str) -> tuple[int, float]:
    """Bytes of all files below a folder, and when one of them last changed (seconds since 1970)."""
    place, files = _open(folder)
    below, changed, size = files.listFiles(place, True), 0, 0
    while below.hasNext():
        file = below.next()
        size, changed = size + file.getLen(), max(changed, file.getModificationTime())
    return size, changed / 1000


def partition_values(folder: str, column: str) -> list[str]:
    """Values of a partition column, from the names of the folders Spark wrote."""
    return [n.split("=", 1)[1] for n in names(folder) if n.startswith(f"{column}=")]


def stamp(folder: str) -> frozenset:
    """What tells whether the tables of a folder changed: names, sizes and times of their files."""
    place, files = _open(folder)
    return frozenset((f.getPath().toString(), f.getLen(), f.getModificationTime())
                     for table in files.listStatus(place) for f in files.listStatus(table.getPath()))


def read_json(path: str, missing: dict) -> dict:
    place, files = _open(path)
    if not files.exists(place):
        return missing
    stream = files.open(place)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _write(files, place, content: dict) -> None:
    stream = files.create(place, False)
    try:
        stream.write(bytearray(json.dumps(content, sort_keys=True).encode()))
    finally:
        stream.close()


#: Stores where files can be linked to a name, and those where they can be renamed, in one step that fails if it is taken.
LINKING = ("file",)
RENAMING = ("hdfs", "webhdfs", "swebhdfs", "ofs", "o3fs")


def create_json(path: str, content: dict) -> bool:
    """Write a file that must not exist yet, in one step; False if somebody else made it first.

    Local disks link a finished file to its name and HDFS renames one, as both fail if the name is taken. Object
    stores have no such rename, but show a file only when it is complete and can refuse to replace one.
    """
    place, files = _open(path)
    files.mkdirs(place.getParent())
    place, files = _open(f"{files.resolvePath(place.getParent()).toString()}/{place.getName()}")  # behind mount points
    store = files.getUri().getScheme()
    if files.exists(place):
        return False
    if store not in LINKING + RENAMING:
        return _create(files, place, content)
    fresh = place.suffix(f".{uuid.uuid4().hex}")
    _write(files, fresh, content)
    try:
        if store in RENAMING:
            return files.rename(fresh, place)
        os.link(fresh.toUri().getPath(), place.toUri().getPath())
        return True
    except FileExistsError:
        return False
    finally:
        files.delete(fresh, False)


def _create(files, place, content: dict) -> bool:
    try:
        _write(files, place, content)
        return True
    except Py4JJavaError:
        if files.exists(place):
            return False
        raise


def replace_json(path: str, content: dict) -> None:
    """Write a sibling file, then rename it over the old one in one step."""
    context = SparkContext.getOrCreate()
    hadoop = context._jvm.org.apache.hadoop.fs
    place, files = _open(path)
    fresh = hadoop.Path(place.getParent(), f".{place.getName()}-{uuid.uuid4().hex}")
    stream = files.create(fresh, True)
    try:
        stream.write(bytearray(json.dumps(content, sort_keys=True).encode()))
    finally:
        stream.close()
    overwrite = context._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    qualified = [p.makeQualified(files.getUri(), files.getWorkingDirectory()) for p in (fresh, place)]
    hadoop.FileContext.getFileContext(qualified[1].toUri(), context._jsc.hadoopConfiguration()).rename(*qualified, overwrite)
