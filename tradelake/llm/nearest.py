"""Exact top-k search by inner product with two cover trees.

Rows and queries are cut into blocks, and every block of rows meets every block of
queries once. There both are indexed by a tree whose nodes cover their points with a
ball. No pair from two balls can score more than the product of the centres plus what
the radii allow, so a pair of nodes is skipped if that is below the k-th best score of
each of its queries so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Points of a leaf, children of an inner node, and rows and queries of a block.
LEAF, CHILDREN, ROW_BLOCK, QUERY_BLOCK = 128, 12, 8192, 1024


class CoverTree:
    """Nodes (first point, end, centre, radius, its norm, children) over points in tree order.

    Children's centres are chosen farthest first, until balls of half the radius cover
    the node or it has CHILDREN of them; each point goes to the nearest centre.
    """

    def __init__(self, points: np.ndarray):
        self.order, self.nodes = np.arange(len(points)), []
        self.points = points
        todo = [(0, len(points), -1)]
        while todo:
            start, end, parent = todo.pop()
            own = points[self.order[start:end]]
            centre = own.mean(axis=0)
            away = np.sqrt(np.square(own - centre).sum(axis=1))
            radius = float(away.max(initial=0.0))
            number = len(self.nodes)
            self.nodes.append((start, end, centre, radius, float(np.sqrt(centre @ centre)), []))
            if parent >= 0:
                self.nodes[parent][5].append(number)
            if end - start <= LEAF or radius == 0:
                continue
            nearest, belongs = away, np.zeros(end - start, np.int64)
            for child in range(CHILDREN):
                farthest = int(nearest.argmax())
                if child and nearest[farthest] <= radius / 2:
                    break
                distance = np.sqrt(np.square(own - own[farthest]).sum(axis=1))
                closer = distance < nearest if child else np.ones(end - start, bool)
                nearest, belongs = np.where(closer, distance, nearest), np.where(closer, child, belongs)
            by_child = np.argsort(belongs, kind="stable")
            self.order[start:end] = self.order[start:end][by_child]
            cuts = np.flatnonzero(np.diff(belongs[by_child])) + start + 1
            todo += [(a, b, number) for a, b in zip([start, *cuts], [*cuts, end], strict=True)]


def search(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids (each queries x k) of the best rows with another id; -inf where there are fewer than k."""
    one, two = CoverTree(queries), CoverTree(rows)
    asked, asked_ids, given, given_ids = queries[one.order], query_ids[one.order], rows[two.order], row_ids[two.order]
    scores, ids = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(q: int, r: int) -> float:
        _, _, a, ra, na, _ = one.nodes[q]
        _, _, b, rb, nb, _ = two.nodes[r]
        most = float(a @ b) + ra * nb + rb * na + ra * rb
        return most + 1e-9 * (na + ra) * (nb + rb)  # rounding must not hide a pair

    todo = [(bound(0, 0), 0, 0)]
    while todo:
        most, q, r = todo.pop()
        start, end, _, query_radius, _, query_parts = one.nodes[q]
        if most < scores[start:end, -1].min():
            continue
        first, last, _, row_radius, _, row_parts = two.nodes[r]
        if not query_parts and not row_parts or end - start <= LEAF and last - first <= LEAF:
            for at in range(first, last, 4 * LEAF):  # a node of equal points may be large
                to = min(at + 4 * LEAF, last)
                found = asked[start:end] @ given[at:to].T
                found[asked_ids[start:end, None] == given_ids[None, at:to]] = -np.inf
                both = np.concatenate([scores[start:end], found], axis=1)
                names = np.concatenate([ids[start:end], np.broadcast_to(given_ids[at:to], found.shape)], axis=1)
                best = np.lexsort((names, -both), axis=1)[:, :k]
                scores[start:end], ids[start:end] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
            continue
        split_queries = query_parts and (not row_parts or query_radius > row_radius)
        pairs = [(p, r) for p in query_parts] if split_queries else [(q, p) for p in row_parts]
        todo += sorted((bound(*pair), *pair) for pair in pairs)  # the most promising is next
    back = np.argsort(one.order)
    return scores[back], ids[back]


def top_k(queries: DataFrame, rows: DataFrame, vec_id: str, vector: str, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` rows with the highest inner product.

    Both tables hold whole-number ids and arrays of numbers; products are computed as
    doubles, so they are exact for whole numbers below 2**53. A row with the query's own
    id is no candidate. Ties go to the smaller id. Vectors that are null, or hold null or
    a value that is not finite, take no part, and only vectors of equal length are
    compared. A query is found once however often it is repeated; repeated rows count
    each time.
    """
    finite = F.forall(vector, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(v.cast("double")))

    def prepared(df: DataFrame, block: int, name: str) -> tuple[DataFrame, int]:
        blocks = max(1, -(-df.count() // block))
        ids = df.where(F.col(vec_id).isNotNull() & finite)
        spread = F.pmod(F.xxhash64(vec_id), F.lit(blocks)).cast("int")
        return ids.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.size(vector).alias("size"), spread.alias(name)), blocks

    asked, query_blocks = prepared(queries.where(finite).dropDuplicates([vec_id]), QUERY_BLOCK, "query_block")
    given, row_blocks = prepared(rows, ROW_BLOCK, "row_block")
    asked = asked.withColumn("row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))
    given = given.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))

    def matrix(table: pa.Table) -> np.ndarray:
        return table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)

    def meet(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not ours.num_rows or not theirs.num_rows or not ours["size"][0].as_py():
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names=names)
        asked_ids = ours["id"].to_numpy()
        scores, ids = search(matrix(ours), asked_ids, matrix(theirs), theirs["id"].to_numpy(), k)
        found = np.isfinite(scores)
        return pa.table([np.repeat(asked_ids, k).reshape(scores.shape)[found], ids[found], scores[found]], names=names)

    keys = ["size", "query_block", "row_block"]
    found = asked.groupBy(*keys).cogroup(given.groupBy(*keys)).applyInArrow(meet, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
