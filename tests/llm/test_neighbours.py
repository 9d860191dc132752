import numpy as np
import pytest

from tradelake.llm import neighbours
from tradelake.llm.neighbours import cut_cells, entry_points, near_vectors


def _brute(queries, rows, k):
    """Exact neighbours: {query: [(score, id), ...]}."""
    found = {}
    for q, a in queries:
        scored = [(-np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)), r) for r, b in rows if r != q and len(a) == len(b)]
        found[q] = [(-s, r) for s, r in sorted(scored)[:k]]
    return found


def _table(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows], "vec_id long, v array<double>")


def _recall(found, expected):
    """Share of the exact neighbours found; equally near ones may stand for each other."""
    hits = sum(sum(f["score"] >= best[-1][0] - 1e-9 for f in found if f["query_id"] == q) for q, best in expected.items())
    return hits / sum(map(len, expected.values()))


def test_cells_are_small_and_hold_everything():
    cells = cut_cells(np.random.default_rng(0).normal(size=(1000, 5)), 100, seed=3)
    assert np.bincount(cells).max() <= 100 and np.bincount(cells).min() > 50


def test_small_tables_are_searched_exactly_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-9, 10, 6) + 0.5) for i in range(150)]
    rows += [(200 + i, rows[3][1]) for i in range(40)]  # many equal vectors
    odd = [(900, None), (901, [0.0] * 6), (902, [1.0, None] * 3), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, []), (None, [1.0] * 6), (906, [1.0, 2.0])]
    table = _table(spark, rows).unionByName(spark.createDataFrame(odd, "vec_id long, v array<double>"))
    table = table.unionByName(table.where("vec_id < 20")).selectExpr("*", "'x' as score", "1 as id", "2 as rank", "3 as node")
    queries = [r for r in rows if r[0] % 10 == 3 or r[0] % 10 == 0]
    got = near_vectors(table.where("vec_id % 10 = 3 or vec_id % 10 = 0 or vec_id > 899"), table, "vec_id", "v", k=5).collect()
    expected = _brute(queries, rows, 5)
    assert {q: [f["vec_id"] for f in sorted(got, key=lambda f: f["rank"]) if f["query_id"] == q] for q in expected} == {q: [r for _, r in best] for q, best in expected.items()}
    assert all(abs(f["score"] - expected[f["query_id"]][f["rank"] - 1][0]) < 1e-12 for f in got) and len(got) == 5 * len(queries)
    assert near_vectors(table.where("vec_id < 3"), table.where("vec_id < 3"), "vec_id", "v").count() == 6
    assert near_vectors(table, table.where("false"), "vec_id", "v").count() == near_vectors(table.where("false"), table, "vec_id", "v").count() == 0


@pytest.mark.parametrize("shard_values", [1 << 22, 1 << 14])
def test_recall_against_brute_force(spark, monkeypatch, shard_values):
    # Small cells and short walks, so that the graph and not the cells must find the neighbours.
    for name, value in {"SHARD_VALUES": shard_values, "CELL": 100, "CUTS": 2, "VIEW": 64, "STRIDE": 16}.items():
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = np.concatenate([rng.normal(size=(1500, 16)), centres[rng.integers(0, 30, 1500)] + 0.05 * rng.normal(size=(1500, 16))])
    rows = list(enumerate(vectors))
    table = _table(spark, rows)
    got = near_vectors(table.where("vec_id % 50 = 0"), table, "vec_id", "v").collect()
    assert len(got) == 60 * 5 and _recall(got, _brute(rows[::50], rows, 5)) >= 0.9


def test_vectors_far_from_zero_and_groups_that_follow_the_ids_are_found(spark):
    rng = np.random.default_rng(3)
    shifted = rng.normal(size=(1500, 16)) + 40 * rng.normal(size=16)
    # Groups of near copies, each in every twentieth row: no link leads from one to another.
    grouped = rng.normal(size=(20, 16))[np.arange(1500) % 20] + 0.0005 * rng.normal(size=(1500, 16))
    for vectors in (shifted, grouped):
        rows = list(enumerate(vectors))
        table = _table(spark, rows)
        got = near_vectors(table.where("vec_id % 25 = 0"), table, "vec_id", "v").collect()
        best = _brute(rows[::25], rows, 5)
        hits = sum(f["vec_id"] in {r for _, r in best[f["query_id"]]} for f in got)
        assert len(got) == 60 * 5 and hits >= 0.95 * len(got)


def test_every_node_can_be_reached_from_an_entry_point():
    links = np.arange(1000)[:, None] // 5 * 5 + np.arange(5)  # 200 groups of five
    assert len(np.unique(entry_points(links) // 5)) == 200
