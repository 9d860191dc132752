import random
import re

import numpy as np
import xxhash

from tradelake.llm import simhash
from tradelake.llm.components import connected_components
from tradelake.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_links, near_duplicate_groups, tree_links


def _plain_fingerprint(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(nodes, linked):
    label = {n: n for n in nodes}

    def root(n):
        while label[n] != n:
            n = label[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {n: root(n) for n in nodes}


def test_fingerprint_follows_its_definition():
    texts = ["", None, "One", "a b c", "A b\x0bC d É é", "x " * 50, " ".join(str(i % 13) for i in range(400)), "a b c d e f"]
    for text in texts:
        assert fingerprint(text, 4) % 2**64 == _plain_fingerprint(text, 4)


def test_tree_joins_what_all_pairs_join():
    rng = random.Random(3)
    points = {rng.getrandbits(64) for _ in range(900)}
    for centre in list(points)[:20]:  # chains and clusters of near fingerprints
        for _ in range(60):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                centre ^= 1 << bit
            points.add(centre)
    points = sorted(points)
    expected = _components(points, lambda a, b: (a ^ b).bit_count() <= 4)
    links = {(int(x), int(y)) for a, b in tree_links(np.array(points, np.uint64), 4) for x, y in zip(a, b, strict=True)}
    joined = {}
    for x, y in links:
        joined.setdefault(x, set()).add(y)
        joined.setdefault(y, set()).add(x)
    for point in points:
        seen, todo = {point}, [point]
        while todo:
            new = joined.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        assert min(seen) == expected[point]


def test_one_shard_with_many_clusters_is_divided(spark, monkeypatch):
    rng = random.Random(4)
    points = set()
    for _ in range(12):
        centre = rng.getrandbits(42) << 22  # the low bits agree, so all share a shard
        points |= {centre ^ (1 << rng.randint(22, 63)) ^ (1 << rng.randint(22, 63)) for _ in range(40)}
    points = sorted(points)
    leaves = []
    flood = simhash._flood
    monkeypatch.setattr(simhash, "_flood", lambda own, bits: leaves.append(len(own)) or flood(own, bits))
    tree_links(np.array(points, np.uint64), 4)
    assert sum(n * n for n in leaves) < len(points) ** 2 / 4
    monkeypatch.undo()

    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(points)]
    links = fingerprint_links(spark.createDataFrame(rows, "simhash long, doc long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    expected = _components(range(len(points)), lambda a, b: (points[a] ^ points[b]).bit_count() <= 4)
    assert {i: got.get(i, i) for i in expected} == expected


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(300, 299), (299, 301), (301, 300), (5, 5), (None, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}, 300: 299, 301: 299}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_equal_brute_force(spark):
    rng = random.Random(8)
    base = [[f"w{rng.randint(0, 500)}" for _ in range(300)] for _ in range(12)]
    texts = []
    for i in range(150):
        words = list(base[i % 12])
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            words[rng.randrange(300)] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", "  ", "short one", "Short ONE", "y" * 200_000]
    docs = spark.createDataFrame([(1000 - i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, simhash string")
    got = {r.doc_id: (r.simhash % 2**64, r.component_id) for r in near_duplicate_groups(docs).collect()}
    prints = {1000 - i: _plain_fingerprint(t, 4) for i, t in enumerate(texts)}
    expected = _components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert got == {d: (prints[d], expected[d]) for d in prints}


def test_repeated_rows_and_missing_ids(spark):
    rows = [(4, "same text here"), (4, "same text here"), (None, "same text here"), (None, "on its own"), (9, "Same text here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == [(4, 4), (4, 4), (9, 4), (None, 4), (None, None)]
    assert near_duplicate_groups(docs.where("false")).count() == 0
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2], rows[3]], key=str)
