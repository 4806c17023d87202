"""Packing of documents into training sequences of fixed length.

Best fit with conflicts: a sequence (bin) takes at most one piece from each source and one from each
cluster of duplicates, so that neighbours in a sequence differ.  Every bin carries bitmaps of the sources
and clusters it holds.  Bins are ordered by their free space; a piece goes to the bin with the least free
space that fits it and shares no bit with it.  A tree over the free space keeps, for each range, the bits
that all bins in it have in common, so the search passes over ranges in which every bin conflicts.

Each task packs the rows of its own partition, block by block, longest pieces first.  No row moves between
tasks, memory is bounded by the block, and neither a frequent source nor a large cluster can overload one.

Defined results: a document longer than a bin is cut into pieces; one without words still takes its end
mark; a null source or cluster conflicts with nothing; repeated rows are packed one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxline.functions.shipping import ship_package

BLOCK_PIECES = 20_000
PIECES = "doc_id string, piece int, first_token long, n_tokens int, bin_id long, bin_tokens int"


def word_tokens(text: Column) -> Column:
    """Length of a text in tokens: its words, then one end mark."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)) + 1


class OpenBins:
    """Bins that still have room, by free space and bitmap."""

    # Every search carries this bit and no bin does; ranges without bins have all bits, so they are skipped.
    ALWAYS = 1

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.common = [-1] * (2 * self.leaves)
        self.levels: dict[int, dict[int, list[int]]] = {}

    def add(self, number: int, space: int, bits: int) -> None:
        self.levels.setdefault(space, {}).setdefault(bits, []).append(number)
        self._refresh(space, self.common[self.leaves + space] & bits)

    def take(self, need: int, bits: int) -> tuple[int, int, int] | None:
        """Remove and return (bin, its free space, its bitmap) of the tightest bin without conflict."""
        return self._search(1, 0, self.leaves, need, bits | self.ALWAYS)

    def _search(self, node: int, low: int, width: int, need: int, bits: int) -> tuple[int, int, int] | None:
        if low + width <= need or self.common[node] & bits:
            return None
        if width > 1:
            half = width // 2
            return (self._search(2 * node, low, half, need, bits)
                    or self._search(2 * node + 1, low + half, half, need, bits))
        level = self.levels[low]
        for held, numbers in level.items():
            if not held & bits:
                number = numbers.pop()
                if not numbers:
                    del level[held]
                    if not level:
                        self._refresh(low, -1)
                return number, low, held
        # Bins taken meanwhile may have left more in common than the tree knows.
        together = -1
        for held in level:
            together &= held
        self._refresh(low, together)
        return None

    def _refresh(self, space: int, common: int) -> None:
        node = self.leaves + space
        self.common[node] = common
        while node > 1:
            node //= 2
            self.common[node] = self.common[2 * node] & self.common[2 * node + 1]


def conflict_bits(sources: pd.Series, clusters: pd.Series) -> list[int]:
    """A bitmap for each piece; values that occur once in the block conflict with nothing and need no bit."""
    bits = [0] * len(sources)
    shift = 1
    for values in (sources, clusters):
        repeated = values.where(values.duplicated(keep=False) & values.notna())
        codes, distinct = pd.factorize(repeated)
        for i in np.flatnonzero(codes >= 0):
            bits[i] |= 1 << (shift + int(codes[i]))
        shift += len(distinct)
    return bits


def pack_block(pieces: pd.DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin number of each piece, and the tokens in each bin."""
    sizes = pieces["n_tokens"].to_numpy()
    bits = conflict_bits(pieces["source"], pieces["cluster"])
    bins, opened, filled = np.zeros(len(pieces), dtype=np.int64), OpenBins(capacity), []
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        number, space, held = opened.take(size, bits[i]) or (len(filled), capacity, 0)
        if number == len(filled):
            filled.append(0)
        bins[i] = number
        filled[number] += size
        if space > size:
            opened.add(number, space - size, held | bits[i])
    return bins, np.array(filled, dtype=np.int64)


def cut(docs: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """One row for each piece of at most ``capacity`` tokens."""
    sizes = docs["size"].to_numpy(dtype=np.int64)
    counts = -(-sizes // capacity)
    pieces = docs.loc[docs.index.repeat(counts)].reset_index(drop=True)
    number = np.arange(len(pieces)) - np.repeat(np.cumsum(counts) - counts, counts)
    return pieces.assign(piece=number, first_token=number * capacity,
                         n_tokens=np.minimum(capacity, np.repeat(sizes, counts) - number * capacity))


def pack_documents(docs: DataFrame, size: Column, source: Column, cluster: Column, capacity: int) -> DataFrame:
    """Assign every document, piece by piece, to sequences of at most ``capacity`` tokens.

    ``size`` is a document's length in tokens (at least 1).  Returns for each piece its document, the
    range of tokens it covers, its bin and the tokens in that bin.
    """
    ship_package()

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_bin = TaskContext.get().partitionId() << 40
        for block in blocks(frames):
            bins, filled = pack_block(block, capacity)
            yield pd.DataFrame({**{c: block[c] for c in ("doc_id", "piece", "first_token", "n_tokens")},
                                "bin_id": next_bin + bins, "bin_tokens": filled[bins]})
            next_bin += len(filled)

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for frame in frames:
            waiting.append(cut(frame, capacity))
            if sum(map(len, waiting)) >= BLOCK_PIECES:
                yield pd.concat(waiting, ignore_index=True)
                waiting = []
        if sum(map(len, waiting)):
            yield pd.concat(waiting, ignore_index=True)

    # Ids travel as text: a column with nulls would otherwise lose digits on its way to pandas.
    columns = docs.select(F.col("doc_id").cast("string"), size.cast("long").alias("size"), source.alias("source"), cluster.alias("cluster"))
    return columns.mapInPandas(pack, PIECES).withColumn("doc_id", F.col("doc_id").cast("long"))
