"""Approximate nearest neighbours by cosine, from a graph that NN-descent builds.

Every vector is linked to near ones. The graph starts from cells that random projections
cut out; then Spark brings the neighbours of each vector together again and again, since
the neighbours of a neighbour are likely to be neighbours too, and each keeps the nearest
it has met. A query walks this graph greedily from a few near entry points.

Vectors are dealt to shards of a fixed number of components, each with a graph of its own,
so a walk is as long and as exact in a large table as in a small one. A query walks through
every shard. Equal vectors are one node of the graph, however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.columns import stored

#: Components of all vectors of a shard: 65,536 vectors of 64.
SHARD_VALUES = 1 << 22
#: Vectors in a cell, and ways of cutting a shard into cells.
CELL, CUTS = 4096, 4
#: Links of a node, and how many of the nearest of them meet in a round.
LINKS, MEETING = 32, 8
#: Rounds end when fewer links than this share are new, and at the latest after ROUNDS.
SETTLED, ROUNDS = 0.02, 2
#: Nodes that a walk keeps in view, and how many of them it visits at once.
VIEW, STRIDE = 256, 64
#: At first one of so many nodes is an entry point. Groups of near copies that no link leads to get entry points of their own.
ENTRY = 8
#: Queries that walk through a shard in one task.
QUERY_BLOCK = 1024


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.ChunkedArray, kind=np.float64) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _distances(products: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Squared distances from inner products and squared lengths."""
    return np.abs(one + other - 2 * products).astype(np.float32)


def _nearness(distances: np.ndarray) -> np.ndarray:
    """Whole numbers of 31 bits that grow as distances shrink.

    They are made of the bits of a float, which tell very small distances apart as well as
    large ones. Vectors may all lie close together.
    """
    return 0x7FFFFFFF - distances.view(np.int32).astype(np.int64)


def _keys(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """A score and a node in one number that sorts by score."""
    return (scores.astype(np.int64) << 32) + nodes


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def cut_cells(vectors: np.ndarray, limit: int, seed: int) -> np.ndarray:
    """Cell of each vector: halves by random projections, until none has more than ``limit``."""
    random, cells, todo, made = np.random.default_rng(seed), np.zeros(len(vectors), np.int32), [np.arange(len(vectors))], 0
    while todo:
        part = todo.pop()
        if len(part) <= limit:
            cells[part] = made
            made += 1
            continue
        one, other = random.choice(part, 2, replace=False)
        part = part[np.argsort(vectors[part] @ (vectors[one] - vectors[other]), kind="stable")]
        todo += [part[: len(part) // 2], part[len(part) // 2 :]]
    return cells


def _number_nodes(table: pa.Table) -> pa.Table:
    """Numbers, codes (of length 1, as floats) and cells of the vectors of a shard."""
    table = table.sort_by("id")
    vectors = _unit(_matrix(table["vector"]))
    cuts = CUTS if len(vectors) > CELL else 1
    cells = np.stack([cut_cells(vectors, CELL, seed) for seed in range(cuts)], axis=1)
    codes = pa.array([code.tobytes() for code in vectors.astype(np.float32)], pa.binary())
    return pa.table([table["shard"], np.arange(len(vectors)), table["id"], table["vector"], codes, _lists(cells)], names=["shard", "node", "id", "vector", "code", "cells"])


def _codes(column: pa.ChunkedArray) -> np.ndarray:
    """Codes as doubles, whose products tell near vectors apart."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1).astype(np.float64)


def _meet_in_cell(table: pa.Table) -> pa.Table:
    """The nearest others in the same cell."""
    codes, nodes = _codes(table["code"]), table["node"].to_numpy()
    most, squares = min(LINKS, len(nodes) - 1), (codes**2).sum(axis=1)
    best = []
    for start in range(0, len(nodes), 512):
        far = _distances(codes[start : start + 512] @ codes.T, squares[start : start + 512, None], squares)
        far[np.arange(len(far)), np.arange(start, start + len(far))] = np.inf
        near = np.argpartition(far, max(most - 1, 0), axis=1)[:, :most]
        best.append(_keys(_nearness(np.take_along_axis(far, near, 1)), nodes[near]))
    return pa.table([table["shard"], nodes, _lists(np.concatenate(best))], names=["shard", "node", "near"])


def _meet_at_nodes(table: pa.Table) -> pa.Table:
    """Members of each meeting learn of the other members that are nearer than the last link they have."""
    order = np.lexsort((-table["score"].to_numpy(), table["host"].to_numpy()))
    host = table["host"].to_numpy()[order]
    starts = np.flatnonzero(np.diff(host, prepend=-1))
    seat = np.arange(len(host)) - np.repeat(starts, np.diff(starts, append=len(host)))
    # A node that very many are near to receives only the nearest of them.
    order, host, seat = (values[seat <= 2 * MEETING] for values in (order, host, seat))
    meeting = np.cumsum(seat == 0) - 1
    rows = np.full((meeting[-1] + 1, 2 * MEETING + 1), -1)
    rows[meeting, seat] = order
    codes, nodes, last = _codes(table["code"]), table["node"].to_numpy(), table["last"].to_numpy()
    here = codes[rows]
    squares = (here**2).sum(axis=2)
    scores = _nearness(_distances(here @ here.transpose(0, 2, 1), squares[:, :, None], squares[:, None, :]))
    members = nodes[rows]
    news = (scores > last[rows][:, :, None]) & (rows[:, :, None] >= 0) & (rows[:, None, :] >= 0) & (members[:, :, None] != members[:, None, :])
    at, one, other = np.nonzero(news)
    counts = news.sum(axis=2).ravel()
    near = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts[counts > 0])]).astype(np.int32), _keys(scores[at, one, other], members[at, other]))
    told = members.ravel()[counts > 0]
    return pa.table([pa.array(np.full(len(told), table["shard"][0].as_py())), told, near], names=["shard", "node", "near"])


def walk(query: np.ndarray, vectors: np.ndarray, links: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Nodes that a greedy walk finds, nearest first; both sides have length 1."""
    seen, visited = np.zeros(len(vectors), bool), np.zeros(len(vectors), bool)
    seen[start] = True
    view, scores = start, vectors[start] @ query
    while True:
        best = np.argsort(-scores, kind="stable")[:VIEW]
        view, scores = view[best], scores[best]
        ahead = view[~visited[view]][:STRIDE]
        if not len(ahead):
            return view
        visited[ahead] = True
        met = np.unique(links[ahead])
        met = met[~seen[met]]
        seen[met] = True
        view, scores = np.concatenate([view, met]), np.concatenate([scores, vectors[met] @ query])


def _links_both_ways(near: pa.ChunkedArray) -> np.ndarray:
    """Per node its links and the nearest nodes that link to it; free places hold the node itself."""
    lengths = near.combine_chunks().value_lengths().to_numpy()
    keys = near.combine_chunks().flatten().to_numpy()
    one, other, scores = np.repeat(np.arange(len(lengths)), lengths), keys & 0xFFFFFFFF, keys >> 32
    links = np.repeat(np.arange(len(lengths), dtype=np.int32)[:, None], 2 * LINKS, axis=1)
    for first, source, target in ((0, one, other), (LINKS, other, one)):
        order = np.lexsort((-scores, source))
        source, target = source[order], target[order]
        place = np.arange(len(source)) - np.searchsorted(source, source)
        fits = place < LINKS
        links[source[fits], first + place[fits]] = target[fits]
    return links


def entry_points(links: np.ndarray) -> np.ndarray:
    """Nodes from which all others can be reached: one of ENTRY at random, and more where no link leads."""
    order = np.random.default_rng(0).permutation(len(links))
    reached, entries = np.zeros(len(links), bool), []
    while len(order):
        ahead = order[::ENTRY]
        entries.append(ahead)
        while len(ahead):
            reached[ahead] = True
            met = np.unique(links[ahead])
            ahead = met[~reached[met]]
        order = order[~reached[order]]
    return np.concatenate(entries)


def _search_shard(k: int):
    names = ["query_id", "node_id", "score"]

    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        if not asked.num_rows or not shard.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names=names)
        shard = shard.sort_by("node")
        exact, ids = _matrix(shard["vector"]), shard["id"].to_numpy()
        queries, vectors, links = _matrix(asked["vector"]), _unit(exact), _links_both_ways(shard["near"])
        lengths = np.linalg.norm(exact, axis=1)
        entries = entry_points(links)
        ahead = vectors[entries]
        found = []
        for query_id, query, unit in zip(asked["id"].to_pylist(), queries, _unit(queries), strict=True):
            start = entries[np.argsort(-(ahead @ unit), kind="stable")[:STRIDE]]
            nodes = walk(unit, vectors, links, start)
            scores = exact[nodes] @ query / (lengths[nodes] * np.linalg.norm(query))
            best = np.lexsort((ids[nodes], -scores))[:k]
            found.append((np.full(len(best), query_id), ids[nodes][best], scores[best]))
        return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], names=names)

    return search


def _usable(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(id, vector) of vectors with a direction; each pair once."""
    value = F.col(vector)
    finite = F.forall(value, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(v.cast("double")))
    rows = df.where(F.col(vec_id).isNotNull() & finite & F.exists(value, lambda v: v != 0))
    return rows.select(F.col(vec_id).cast("bigint").alias("id"), value.alias("vector")).distinct()


def _merged(lists: DataFrame, updates: DataFrame | None = None) -> DataFrame:
    """(shard, node, near, fresh): the LINKS nearest that a node was told of, and how many are new."""
    both = lists.select("shard", "node", "near", F.lit(True).alias("old"))
    if updates is not None:
        both = both.unionByName(updates.select("shard", "node", "near", F.lit(False).alias("old")))
    met = both.groupBy("shard", "node").agg(F.flatten(F.collect_list("near")).alias("near"), F.first(F.when(F.col("old"), F.col("near")), True).alias("before"))
    near = F.slice(F.sort_array(F.array_distinct("near"), asc=False), 1, LINKS)
    return met.select("shard", "node", near.alias("near"), F.size(F.array_except(near, "before")).alias("fresh"))


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """(shard, node, near) by NN-descent over (shard, node, code, cells)."""
    cells = nodes.select("shard", "node", "code", F.posexplode("cells").alias("cut", "cell"))
    lists = cells.groupBy("shard", "cut", "cell").applyInArrow(_meet_in_cell, "shard bigint, node bigint, near array<bigint>")
    lists = stored(_merged(lists), "neighbour-lists")
    total = lists.agg(F.sum(F.size("near"))).first()[0] or 0
    for _ in range(ROUNDS if total else 0):
        # Scores are not negative; a node with free places takes any.
        last = F.when(F.size("near") < LINKS, F.lit(-(2**31))).otherwise(F.shiftright(F.element_at("near", -1), 32))
        guests = nodes.select("shard", "node", "code").join(lists.select("shard", "node", last.alias("last")), ["shard", "node"])
        links = lists.select("shard", "node", F.explode(F.slice("near", 1, MEETING)).alias("key"))
        links = links.select("shard", F.col("node").alias("a"), F.col("key").bitwiseAND(0xFFFFFFFF).alias("b"), F.shiftright("key", 32).alias("score"))
        sides = F.array(F.struct(F.col("a").alias("host"), F.col("b").alias("node")), F.struct(F.col("b").alias("host"), F.col("a").alias("node")))
        invited = links.select("shard", "score", F.inline(sides))
        hosts = lists.select("shard", F.lit(2**31).cast("bigint").alias("score"), F.col("node").alias("host"), "node")
        meetings = invited.unionByName(hosts).distinct().join(guests, ["shard", "node"]).withColumn("room", F.expr("host div 256"))
        news = meetings.groupBy("shard", "room").applyInArrow(_meet_at_nodes, "shard bigint, node bigint, near array<bigint>")
        lists = stored(_merged(lists, news), "neighbour-lists")
        if lists.agg(F.sum("fresh")).first()[0] < SETTLED * total:
            break
    return lists.select("shard", "node", "near")


def near_vectors(queries: DataFrame, rows: DataFrame, vec_id: str, vector: str, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` rows found nearest by cosine, ties to the smaller id.

    All rows are indexed; the search may miss some of the nearest. ``score`` is the exact
    cosine of the given vectors, as a double. A row with the query's own id is no candidate.
    Vectors that are null or zero, or hold null or a value that is not finite, take no part,
    and only vectors of equal length are compared. An id that comes with several vectors is
    found once, by the nearest of them, and asks with each of them.
    """
    usable = stored(_usable(rows, vec_id, vector), "vectors")
    same = Window.partitionBy("vector")
    # Of equal vectors the k + 1 smallest ids are enough for any query, its own among them.
    equal = usable.withColumn("copy", F.row_number().over(same.orderBy("id"))).where(F.col("copy") <= k + 1).withColumn("node_id", F.min("id").over(same))
    equal = stored(equal, "distinct-vectors")
    single = equal.where("copy = 1").select("id", "vector")
    parts = max(1, -(-(single.agg(F.sum(F.size("vector"))).first()[0] or 0) // SHARD_VALUES))
    shard = F.size("vector") * F.lit(1 << 32) + F.pmod(F.xxhash64("id"), F.lit(parts))
    value = dict(single.dtypes)["vector"]
    nodes = single.withColumn("shard", shard).groupBy("shard").applyInArrow(
        _number_nodes, f"shard bigint, node bigint, id bigint, vector {value}, code binary, cells array<int>"
    )
    nodes = stored(nodes, "graph-nodes")
    graph = nodes.select("shard", "node", "id", "vector").join(neighbour_graph(nodes), ["shard", "node"])

    asked = _usable(queries, vec_id, vector)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    first = F.size("vector") * F.lit(1 << 32)
    asked = asked.withColumn("shard", F.explode(F.sequence(first, first + (parts - 1))))
    graph = graph.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
    found = asked.groupBy("shard", "block").cogroup(graph.groupBy("shard", "block")).applyInArrow(_search_shard(k + 1), "query_id bigint, node_id bigint, score double")

    named = found.join(equal.select("node_id", F.col("id").alias("vec_id")), "node_id").where("vec_id <> query_id")
    best = named.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
