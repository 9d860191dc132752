import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tradelake.llm.manifest import build_block, build_manifest, fold, place, record_digest


def _sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(row):
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _reduce(nodes):
    """(root, path of every node) of one tree, by plain lists."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    paths[leaf].append(("".join(nodes[run.start : i]), "".join(nodes[i + 1 : run.stop])))
        nodes, owners = [_sha(*(nodes[i] for i in run)) for run in runs], [sum((owners[i] for i in run), []) for run in runs]
    return nodes[0], paths


def _brute(rows):
    """{record: (subroot, path)} and the root; equal records have several places."""
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        ordered = sorted(by_source[name], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees[name] = (ordered, *_reduce([_leaf(r) for r in ordered]))
    root, tops = _reduce([trees[name][1] for name in names])
    return root, sorted((_leaf(r), sub, p + tops[i]) for i, name in enumerate(names) for ordered, sub, paths in [trees[name]] for r, p in zip(ordered, paths, strict=True))


def test_addresses_fill_a_tree_and_keep_lower_trees_together():
    for rows in range(1, 7):
        found = [place(rows, depth, np.arange(3**depth)) for depth in range(rows)]
        assert sorted(np.concatenate(found)) == list(range((3**rows - 1) // 2))
    # Four rows: the upper two take 4 places, then each tree of two rows below lies in 4 places of its own.
    assert place(4, 1, np.arange(3)).tolist() == [1, 2, 3]
    assert place(4, 2, np.arange(9)).tolist() == [4 + 4 * i for i in range(9)]
    assert place(4, 3, np.arange(6)).tolist() == [5, 6, 7, 9, 10, 11]


def test_a_block_hashes_a_lone_node_again():
    assert build_block([_sha("a")], 2)[0].tobytes().hex() == _sha(_sha(_sha("a")))


def test_paths_equal_a_plain_tree_and_lead_to_the_root(spark):
    rng = random.Random(4)
    sources = [None, "", "a", "B", "é", "zz"] + [f"host{i}" for i in range(14)]
    rows = [(i, "a" if rng.random() < 0.5 else rng.choice(sources), rng.choice([None, "", "t\n", "Grüße " * i])) for i in range(300)]
    rows += [(None, "a", "x"), (None, "a", "y"), (7, "a", "t"), (7, "a", "t")]
    table = spark.createDataFrame(rows, "id long, source string, text string").repartition(5)
    table = table.withColumn("leaf", record_digest(F.col("id"), F.col("source"), F.col("text"))).selectExpr("*", "1 as tree", "'x' as path", "2 as digest", "3 as position")
    for levels in (1, 2, 7):
        manifest = build_manifest(table, "source", "id", "leaf", levels)
        proofs = manifest.prove().withColumn("folded", fold(F.col("digest"), F.col("path"))).collect()
        root, expected = _brute(rows)
        assert manifest.root == root and {p["folded"] for p in proofs} == {root}
        assert sorted((p["digest"], p["subroot"], [tuple(s) for s in p["path"]]) for p in proofs) == expected
        assert sorted(p["record"]["leaf"] for p in proofs) == sorted(_leaf(r) for r in rows)


def test_one_record_and_none(spark):
    table = spark.createDataFrame([(1, None)], "id long, source string").withColumn("leaf", F.lit("ab" * 32))
    manifest = build_manifest(table, "source", "id", "leaf")
    proof = manifest.prove().first()
    assert manifest.root == proof["subroot"] == "ab" * 32 and proof["path"] == []
    empty = build_manifest(table.where("false"), "source", "id", "leaf")
    assert empty.root is None and empty.prove().count() == 0
