"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

Texts whose 64-bit fingerprints differ in few bits are linked, and documents that
links join form one group. Equal fingerprints are handled once.

Distances between unrelated fingerprints crowd around 32 bits, where a ball of a few
bits overlaps most of any division of all 64 bits. So the first division looks at
parts of the bits: of ``max_bits + 2`` blocks, two fingerprints within ``max_bits``
agree on two at least, and so meet in the shard of those blocks' values, at distance
0 on them. Inside a shard, a vantage-point tree finds the links: points are divided
by their distance to a vantage point, those within ``max_bits`` beyond the radius go
to both sides, and by the triangle inequality no other pair can be linked across.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.columns import stored, with_text_columns
from tradelake.llm.components import connected_components

#: Points of a tree leaf, within which distances are computed directly.
LEAF = 32


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit number.

    Words are runs of anything but ASCII white space, A-Z in lower case; shingles are
    ``shingle_words`` neighbouring words joined by spaces, repeats included, or all
    words if there are fewer. A bit is set if more than half of the shingles' hashes
    (XXH64, seed 42) have it. Without words, as for null, the fingerprint is 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    width = min(shingle_words, len(words))
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[: len(words) - width + 1], ends[width - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        spans = zip(starts[at : at + (1 << 16)].tolist(), ends[at : at + (1 << 16)].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<i8")[0])


def with_fingerprint(df: DataFrame, text: str = "text", shingle_words: int = 4, keep_text: bool = True) -> DataFrame:
    """Add ``simhash`` bigint, the fingerprint of the whole text, to every row; ``keep_text`` tells whether the text stays."""
    return with_text_columns(df, text, "simhash bigint", lambda: lambda texts: [(fingerprint(t, shingle_words),) for t in texts], keep_text)


def _distance(points: np.ndarray, to) -> np.ndarray:
    return np.bitwise_count(points ^ to)


def _pairs_left(points: np.ndarray, centre: np.uint64, max_bits: int) -> tuple[int, int, np.uint64]:
    """(pairs, radius, centre) of the division around a centre that leaves the fewest pairs to compare."""
    upto = np.cumsum(np.bincount(_distance(points, centre), minlength=65 + max_bits))
    pairs = upto[max_bits:] ** 2 + (len(points) - upto[:65]) ** 2
    radius = int(pairs.argmin())
    return int(pairs[radius]), radius, centre


def tree_links(points: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links between distinct fingerprints that join the same points as all pairs within ``max_bits`` do.

    The points are divided by their distance from one of them; of a few such centres and
    all radii, those are taken that leave the fewest pairs. Points up to ``max_bits`` beyond the radius go to both sides, so no
    pair is lost. Where none saves a tenth of the pairs, they are compared directly.
    """
    links, todo = [], [points]
    while todo:
        points = todo.pop()
        if len(points) > LEAF:
            left, radius, centre = min(_pairs_left(points, centre, max_bits) for centre in points[:: len(points) // 6])
            if left < 0.9 * len(points) ** 2:
                away = _distance(points, centre)
                todo += [points[away <= radius + max_bits], points[away > radius]]
                continue
        links += _flood(points, max_bits)
    return links


def _flood(points: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each group of linked points as links of its members to the first; every point is compared once with what is left."""
    links = []
    while len(points) > 1:
        first, frontier, points = points[0], points[:1], points[1:]
        while len(frontier) and len(points):
            block, frontier = frontier[:64], frontier[64:]
            near = (_distance(points[None, :], block[:, None]) <= max_bits).any(axis=0)
            if near.any():
                found, points = points[near], points[~near]
                links.append((np.full(len(found), first), found))
                frontier = np.concatenate([frontier, found])
    return links


def _shard_links(max_bits: int):
    """Links in a stream of batches (shard, simhash, doc), each shard's rows in a row."""

    def within(shard: np.ndarray, points: np.ndarray, doc: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(np.concatenate([[True], (shard[1:] != shard[:-1]).any(axis=1)]))
        sizes = np.diff(np.append(starts, len(shard)))
        found = []
        small = np.repeat(sizes <= 16, sizes)
        for step in range(1, min(16, sizes.max(initial=1))):  # all pairs of all small shards at once
            same = small[step:] & (shard[step:] == shard[:-step]).all(axis=1) & (_distance(points[step:], points[:-step]) <= max_bits)
            found.append((doc[:-step][same], doc[step:][same]))
        for start, size in zip(starts[sizes > 16], sizes[sizes > 16], strict=True):
            own = points[start : start + size]
            order = np.argsort(own)
            ids = doc[start : start + size][order]
            found += [(ids[np.searchsorted(own[order], a)], ids[np.searchsorted(own[order], b)]) for a, b in tree_links(own, max_bits)]
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy() for i in range(4)], axis=1)
            cut = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
            if len(cut):  # the last shard may go on in the next batch
                yield from emit(np.concatenate([*held, rows[: cut[-1] + 1]]))
                held, rows = [], rows[cut[-1] + 1 :]
            held.append(rows)
        if held:
            yield from emit(np.concatenate(held))

    def emit(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        for a, b in within(rows[:, :2], rows[:, 2].view(np.uint64), rows[:, 3]):
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return run


def fingerprint_links(points: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) between the ``doc`` of distinct ``simhash`` values, enough to join all within ``max_bits``."""
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [x | y for x, y in combinations(blocks, 2)]
    values = F.array(*(F.col("simhash").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)) for m in masks))
    shards = points.select(F.posexplode(values).alias("blocks", "value"), "simhash", "doc")
    shards = shards.select(F.col("blocks").cast("bigint"), "value", "simhash", "doc")
    return shards.repartition("blocks", "value").sortWithinPartitions("blocks", "value").mapInArrow(_shard_links(max_bits), "a bigint, b bigint")


def near_duplicate_groups(df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, simhash, component_id) for every row of ``df``.

    ``component_id`` is the smallest id that links can reach from the row, its own
    included. Fingerprints link at ``max_bits`` or fewer differing bits; texts without
    words have fingerprint 0 and link like any other. A row without id takes its
    fingerprint's group, and is null where no row of the group has an id. Ids are
    whole numbers; repeated rows are returned as often as they come.
    """
    ids = df.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    marked = stored(with_fingerprint(ids, "text", shingle_words, keep_text=False), "simhash")
    points = stored(marked.groupBy("simhash").agg(F.min("doc_id").alias("doc")), "fingerprints")
    joined = connected_components(fingerprint_links(points.where("doc is not null"), max_bits))
    groups = points.join(joined, points["doc"] == joined["node"], "left").select("simhash", F.coalesce("component", "doc").alias("component_id"))
    return marked.join(groups, "simhash").select("doc_id", "simhash", "component_id")


def drop_near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``df`` with one document of each near-duplicate group: that with the smallest id, once if it is repeated.

    Rows without id can't be told apart by it, so all of them stay. Columns stay as they are.
    """
    groups = near_duplicate_groups(df.where(F.col(doc_id).isNotNull()), doc_id, text, shingle_words, max_bits)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    return df.where(F.col(doc_id).isNotNull()).join(dropped, doc_id, "left_anti").dropDuplicates([doc_id]).select(*df.columns).unionAll(df.where(F.col(doc_id).isNull()))
