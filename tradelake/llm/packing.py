"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.columns import word_count

#: Pieces that one task packs together, on average.
SHARD_PIECES = 20_000


class CapacityTree:
    """Open bins by free room: a segment tree over the amounts of room finds the tightest fit.

    A leaf holds the bins with that much room, an inner node how many there are below.
    """

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.below = [0] * (2 * self.leaves)
        self.bins: dict[int, list[int]] = {}

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.below[node] += change
            node >>= 1

    def add(self, number: int, room: int) -> None:
        held = self.bins.setdefault(room, [])
        held.append(number)
        if len(held) == 1:
            self._count(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (bin, room) with the least room that holds ``need``, the latest such bin."""
        node = need + self.leaves
        if not self.below[node]:
            # Up to the first right-hand neighbour that holds a bin, then down its left edge.
            while node > 1 and (node & 1 or not self.below[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.below[2 * node])
        room = node - self.leaves
        number = self.bins[room].pop()
        if not self.bins[room]:
            self._count(room, -1)
        return number, room


def pack(lengths: np.ndarray, sizes: list[int], overhead: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of every length, and the size of every bin.

    Longest first, each piece goes to the open bin with the least room that holds it.
    If none does, each permitted size is filled on trial with the longest of the
    remaining pieces that fit, and a bin opens in the size with the least cost per word,
    where a bin costs the smallest size that holds its contents plus ``overhead``. At the
    end every bin shrinks to that size.
    """
    sizes = sorted(sizes)
    order = np.argsort(-lengths, kind="stable").tolist()
    longest = lengths[order].tolist()
    # For every amount of room, where the pieces begin that fit into it.
    fitting = np.searchsorted(-lengths[order], -np.arange(sizes[-1] + 1)).tolist()

    def cost(at: int, size: int) -> float:
        """Cost per word of a bin of this size that starts with the piece at a place in the order."""
        room = size
        while at < len(longest) and longest[at]:
            room -= longest[at]
            at = max(at + 1, fitting[room])
        return (sizes[bisect_left(sizes, size - room)] + overhead) / max(1, size - room)

    tree, filled = CapacityTree(sizes[-1]), []
    bins, offsets, capacity = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    for at, i in enumerate(order):
        length = longest[at]
        fit = tree.take(length)
        if fit is None:
            size = min((s for s in sizes if s >= length), key=lambda s: (cost(at, s), s))
            fit = len(filled), size
            filled.append(0)
            capacity.append(size)
        number, room = fit
        bins[i], offsets[i] = number, filled[number]
        filled[number] += length
        tree.add(number, room - length)
    return bins, offsets, np.array(sizes)[np.searchsorted(sizes, filled)] if filled else np.zeros(0, np.int64)


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sizes: tuple[int, ...] = (512, 1024, 2048, 4096), overhead: int = 16) -> DataFrame:
    """Places of all documents in bins of the permitted ``sizes``, measured in words.

    Returns doc_id, piece, first_word, n_words, bin_id, bin_size and bin_offset. A
    document longer than the largest size is cut into pieces, numbered from 0, of that
    size and a rest; together the pieces hold each word once. Null and empty texts
    are one piece without words, which takes no room. Repeated rows are packed as often
    as they come. Each task packs a random share of the pieces, so bins never mix shares.
    """
    largest = max(sizes)
    rows = docs.select(F.col(doc_id).alias("doc_id"), word_count(text).alias("size"))
    rows = rows.withColumn("piece", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("size") / largest).cast("int") - 1))))
    first = F.col("piece").cast("long") * largest
    rows = rows.select("doc_id", "piece", first.alias("first_word"), F.least(F.col("size") - first, F.lit(largest)).alias("n_words"))
    shards = max(1, round(docs.count() / SHARD_PIECES))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "n_words"), F.lit(shards)))

    def pack_shard(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("n_words", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets, capacity = pack(pieces["n_words"].to_numpy(), list(sizes), overhead)
        numbers = (pieces["shard"][0].as_py() << 32) + bins  # each shard has a range of its own
        places = zip(("bin_id", "bin_size", "bin_offset"), (numbers, capacity[bins], offsets), strict=True)
        pieces = pieces.drop_columns("shard")
        for name, values in places:
            pieces = pieces.append_column(name, pa.array(values))
        return pieces

    kind = rows.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, piece int, first_word bigint, n_words bigint, bin_id bigint, bin_size bigint, bin_offset bigint"
    return rows.groupBy("shard").applyInArrow(pack_shard, columns)
