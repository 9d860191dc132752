"""Merkle manifest of a dataset: one hash for all records, and a short proof for each.

Records are leaves in a fixed order. Runs of three neighbours are hashed together, level by
level, to one root per source; the roots of the sources are joined in the same way. The
tree is stored in blocks of a few levels, and the blocks' roots are the leaves of the next
blocks, so each task hashes or reads one block. Inside a block the nodes lie in van Emde
Boas order: the upper half of the levels first, then each tree below it, all laid out in
the same way. The nodes on a path thus lie close together whatever the size of a cache
line or page.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradelake.llm.columns import stored

#: Neighbours that are hashed together, and levels of hashing in a block (2,187 leaves).
ARITY, BLOCK_LEVELS = 3, 7

#: What a proof holds: from the leaf upwards, the digests left and right of the own one in each run.
PATH = "array<struct<left: string, right: string>>"


def _size(rows: int) -> int:
    return (ARITY**rows - 1) // (ARITY - 1)


def place(rows: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Addresses of the nodes ``index`` at ``depth`` (0: root) of a full tree with ``rows`` rows of nodes."""
    if rows == 1:
        return np.zeros_like(index)
    upper = rows // 2
    if depth < upper:
        return place(upper, depth, index)
    width = ARITY ** (depth - upper)  # nodes of this row in each of the lower trees
    return _size(upper) + index // width * _size(rows - upper) + place(rows - upper, depth - upper, index % width)


@functools.cache
def _addresses(rows: int) -> list[np.ndarray]:
    """Addresses of all nodes, row by row from the leaves."""
    return [place(rows, depth, np.arange(ARITY**depth)) for depth in reversed(range(rows))]


def build_block(digests: list[str], levels: int) -> np.ndarray:
    """Nodes of ``levels`` levels of hashing over ``digests`` (hex), each as 32 bytes in its place; the root is first."""
    nodes = np.zeros((_size(levels + 1), 32), np.uint8)
    for level, addresses in enumerate(_addresses(levels + 1)):
        if level:
            digests = [hashlib.sha256("".join(digests[i : i + ARITY]).encode()).hexdigest() for i in range(0, len(digests), ARITY)]
        nodes[addresses[: len(digests)]] = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(-1, 32)
    return nodes


def siblings(nodes: np.ndarray, levels: int, leaves: int) -> list[tuple[list[str], list[str]]]:
    """Per level, what stands left and right of each node in its run."""
    found = []
    for addresses in _addresses(levels + 1)[:-1]:
        row = [digest.tobytes().hex() for digest in nodes[addresses[:leaves]]]
        starts = [i - i % ARITY for i in range(leaves)]
        found.append((["".join(row[s:i]) for i, s in enumerate(starts)], ["".join(row[i + 1 : s + ARITY]) for i, s in enumerate(starts)]))
        leaves = -(-leaves // ARITY)
    return found


def record_digest(*columns: Column) -> Column:
    """Hex SHA-256 of a record: for each column ``-`` if null, else its length in UTF-8 bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]), 256))


def _numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with ``position`` in their ``tree``, from 0, and its ``size``.

    They are sorted by ranges, so one large tree is spread over many tasks. Only the ranges,
    not the leaves, are counted up by a window.
    """
    ordered = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "ordered-leaves")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = placed.groupBy("tree", "part").agg(F.min("place").alias("start"), F.count("*").alias("rows"))
    runs = runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("start")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return placed.join(runs, ["tree", "part"]).withColumn("position", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def _build(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Blocks over (tree, position, size, digest), from the leaves' up; a block is a leaf of the next ones."""
    width = ARITY**levels

    def block(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        tree, position, size = (table[name][0].as_py() for name in ("tree", "position", "size"))
        own = next(level for level in range(levels + 1) if ARITY**level >= min(size, width))
        nodes = build_block(table["digest"].to_pylist(), own)
        return pa.table({"tree": [tree], "position": [position // width], "size": [-(-size // width)], "leaves": [table.num_rows],
                         "levels": [own], "nodes": [nodes.tobytes()], "digest": [nodes[0].tobytes().hex()]})

    schema = "tree string, position bigint, size bigint, leaves bigint, levels bigint, nodes binary, digest string"
    tiers, left = [], leaves
    while not tiers or not left.isEmpty():
        split = left.select("tree", "position", "size", "digest").withColumn("block", F.expr(f"position div {width}"))
        tiers.append(stored(split.groupBy("tree", "block").applyInArrow(block, schema), "manifest-blocks"))
        left = tiers[-1].where("size > 1")
    return tiers


def _prove(leaves: DataFrame, blocks: DataFrame, levels: int) -> DataFrame:
    """``leaves`` with their ``path`` and ``subroot``; ``blocks`` have their own already."""
    kept = leaves.withColumn("block", F.expr(f"position div {ARITY**levels}"))
    names = leaves.columns
    schema = StructType(leaves.schema.fields + StructType.fromDDL(f"path {PATH}, subroot string").fields)
    arrow = to_arrow_schema(schema)

    def read(own: pa.Table, block: pa.Table) -> pa.Table:
        if not own.num_rows or not block.num_rows:
            return arrow.empty_table()
        block = block.to_pylist()[0]
        nodes = np.frombuffer(block["nodes"], np.uint8).reshape(-1, 32)
        left, right, index = [], [], []
        at = own["position"].to_numpy() % ARITY**levels
        for lefts, rights in siblings(nodes, block["levels"], block["leaves"]):
            index.append(len(left) + at)
            left, right, at = left + lefts, right + rights, at // ARITY
        for side in block["path"]:
            index.append(np.full(own.num_rows, len(left)))
            left, right = left + [side["left"]], right + [side["right"]]
        order = np.stack(index, axis=1).ravel() if index else np.zeros(0, np.int64)
        sides = pa.StructArray.from_arrays([pa.array(side, pa.string()).take(pa.array(order)) for side in (left, right)], ["left", "right"])
        path = pa.ListArray.from_arrays(pa.array(np.arange(own.num_rows + 1, dtype=np.int32) * len(index)), sides)
        return pa.table([*(own[name] for name in names), path, pa.array([block["subroot"]] * own.num_rows, pa.string())], names=arrow.names).cast(arrow)

    return kept.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "position")).applyInArrow(read, schema)


@dataclass(frozen=True)
class Manifest:
    """The root of a dataset, its leaves in order, and the stored blocks with the paths that lead from them to the root."""

    root: str | None
    leaves: DataFrame
    blocks: DataFrame
    levels: int

    def prove(self) -> DataFrame:
        """(record, digest, path, subroot): the input's columns, and what leads from a record to its source's root and the root."""
        return _prove(self.leaves, self.blocks, self.levels).select("record", "digest", "path", "subroot")


def build_manifest(records: DataFrame, source: str, order: str, digest: str, levels: int = BLOCK_LEVELS) -> Manifest:
    """Hash all ``records``, each with its ``digest`` (see ``record_digest``), to one root.

    Leaves go by ``source`` in byte order, null first, then by ``order``, then by digest, so
    repeated rows and rows without an id have a fixed place too. An empty table has no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    leaves = records.select(tree.alias("tree"), F.col(order).alias("key"), F.col(digest).alias("digest"), F.struct("*").alias("record"))
    leaves = stored(_numbered(stored(leaves, "leaves"), ["key", "digest"]), "numbered-leaves")
    tiers = _build(leaves, levels)
    roots = functools.reduce(DataFrame.unionByName, [tier.where("size = 1").select(F.col("tree").alias("key"), "digest") for tier in tiers])
    tops = stored(_numbered(roots.withColumn("tree", F.lit("")), ["key"]), "source-roots")
    upper = _build(tops, levels)
    top = upper[-1].first()
    above = upper[-1].withColumn("path", F.array().cast(PATH)).withColumn("subroot", F.lit(None).cast("string"))
    for tier in reversed(upper[:-1]):
        above = _prove(tier, above, levels)
    paths = stored(_prove(tops, above, levels).select(F.col("key").alias("tree"), "path", F.col("digest").alias("subroot")), "source-paths")
    above = None
    for tier in reversed(tiers):
        finished = tier.where("size = 1").join(paths, "tree")
        inner = above and _prove(tier.where("size > 1"), above, levels)
        above = stored(finished.unionByName(inner) if inner else finished, "manifest-paths")
    return Manifest(top and top["digest"], leaves, above, levels)
