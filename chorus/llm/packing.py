"""Documents packed into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.common import save

#: Pieces that one task packs together, about: groups are drawn by hash.
GROUP_PIECES = 1 << 16
#: Sequence numbers set aside for each group, far more than its pieces, and groups set aside for each round.
GROUP_NUMBERS = 1 << 20
ROUND_GROUPS = 1 << 32
#: A sequence filled less than this goes into the next round, with those of other groups.
LOOSE = 0.95
#: Bins in a row that could not be emptied, after which the local search ends.
PATIENCE = 50


def cut(docs: DataFrame, capacity: int) -> DataFrame:
    """The rows of `docs` with their `ids` cut into pieces of `capacity`; the last may be shorter.

    Adds piece (from 0), start (ids of the document before the piece) and length. A row whose
    ids are null or empty gives no piece.
    """
    size = F.floor(F.octet_length("ids") / 4)
    pieces = docs.drop("piece", "start", "length").where(size > 0).withColumn("piece", F.explode(
        F.sequence(F.lit(0), F.floor((size - 1) / capacity).cast("int")))).withColumn(
        "start", F.col("piece").cast("long") * capacity)
    ids = F.expr(f"substring(ids, int(start * 4 + 1), {capacity * 4})")
    return pieces.withColumn("ids", ids).withColumn("length", F.floor(F.octet_length("ids") / 4).cast("long"))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """The pieces with sequence_id and offset: as few sequences of `capacity` as the search finds.

    `pieces` needs a length from 1 to capacity; rows may repeat, and each gets its own place.
    Columns sequence_id and offset are replaced. An empty table returns no rows.

    Groups of pieces are packed side by side (see `pack_group`). What stays loosely filled in a group
    is packed again with the loose sequences of the others, as long as that takes fewer groups.
    """
    pieces = save(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()), "pieces")
    rest, groups, places, turn = pieces.select("_row", "length"), None, None, 0
    while (now := -(-rest.count() // GROUP_PIECES)) and (groups is None or now < groups):
        groups = now
        placed = save(_pack_groups(rest, groups, capacity, turn), "places")
        tight = placed.where(F.col("fill") >= LOOSE * capacity)
        loose = placed.where(F.col("fill") < LOOSE * capacity)
        places, last = (tight if places is None else places.unionAll(tight)), loose
        rest, turn = loose.select("_row", "length"), turn + 1
    if places is None:
        return pieces.drop("_row").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    return pieces.join(places.unionAll(last).select("_row", "sequence_id", "offset"), "_row").drop("_row")


def _pack_groups(pieces: DataFrame, groups: int, capacity: int, turn: int) -> DataFrame:
    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "_row"], ascending=[False, True], ignore_index=True)
        group["bin"] = pack_group(group["length"].to_numpy(), capacity)
        group["offset"] = group.groupby("bin")["length"].cumsum() - group["length"]
        group["fill"] = group.groupby("bin")["length"].transform("sum")
        group["sequence_id"] = (turn * ROUND_GROUPS + key[0]) * GROUP_NUMBERS + group["bin"]
        return group[["_row", "length", "sequence_id", "offset", "fill"]]

    group = F.pmod(F.xxhash64("_row", F.lit(turn)), F.lit(groups)).alias("group")
    return pieces.groupBy(group).applyInPandas(run, "_row long, length long, sequence_id long, offset long, fill long")


def pack_group(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each length, for lengths in descending order.

    Best fit first; then, unless no fewer bins could hold them, a local search empties the
    emptiest bins. It moves a piece to a fuller bin, or exchanges one or two pieces for a
    smaller one there. Each step raises the sum of squared fills, so the search ends.
    """
    bins = np.empty(len(lengths), np.int64)
    by_gap: dict[int, list[int]] = {}
    gaps, n = 0, 0  # bit g of gaps: some bin has g tokens left
    for i, size in enumerate(lengths.tolist()):
        if fitting := gaps >> size:
            gap = size + (fitting & -fitting).bit_length() - 1
            at = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, at, n = capacity, n, n + 1
        bins[i] = at
        if left := gap - size:
            by_gap.setdefault(left, []).append(at)
            gaps |= 1 << left
    return improve(lengths, bins, capacity)


def improve(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty bins by moves and exchanges that raise the sum of squared fills."""
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    fewest = -(-int(lengths.sum()) // capacity)
    given_up = np.zeros(len(fill), bool)
    failures = 0
    while np.count_nonzero(fill) > fewest and failures < PATIENCE:
        open_bins = np.flatnonzero((fill > 0) & (fill < capacity) & ~given_up)
        if not len(open_bins):
            break
        source = open_bins[fill[open_bins].argmin()]
        while fill[source] and _step(lengths, bins, fill, source, capacity):
            given_up[:] = False  # what changed may help the others
        given_up[source] = True
        failures = failures + 1 if fill[source] else 0
    return np.unique(bins, return_inverse=True)[1]


def _step(lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, source: int, capacity: int) -> bool:
    """Take some tokens out of the source bin into a bin at least as full; False if nothing fits."""
    own = np.flatnonzero(bins == source)
    fuller = (fill >= fill[source]) & (fill < capacity)
    fuller[source] = False
    room = np.where(fuller, capacity - fill, -1)
    for i in own:  # move one piece where it fits best
        fits = np.flatnonzero(room >= lengths[i])
        if len(fits):
            _move(lengths, bins, fill, [i], fits[room[fits].argmin()])
            return True
    there = np.flatnonzero(room[bins] > 0)
    if not len(there):
        return False
    space, size = room[bins[there]], lengths[there]
    for given in [(i,) for i in own] + list(combinations(own, 2)):
        gain = lengths[list(given)].sum() - size
        gain = np.where((gain > 0) & (gain <= space), gain, 0)
        best = gain.argmax()
        if gain[best]:
            target = bins[there[best]]
            _move(lengths, bins, fill, [there[best]], source)
            _move(lengths, bins, fill, list(given), target)
            return True
    return False


def _move(lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, pieces: list[int], target: int) -> None:
    for i in pieces:
        fill[bins[i]] -= lengths[i]
        fill[target] += lengths[i]
        bins[i] = target
