"""Jobs without reference SQL, checked against brute-force Python over the same input tables."""

import collections
import os

import pyarrow.parquet as pq
import pytest

from tradelake import jobs

DATASETS = ["sf0.01", "odd"]


def _nodes(folder):
    return pq.read_table(os.path.join(folder, "job_nodes.parquet")).to_pylist()


def _graph(rows):
    """Lower-cased adjacency: job -> set of defined jobs it depends on."""
    defined = {r["name"].lower() for r in rows if r["name"] is not None}
    deps = collections.defaultdict(set)
    for r in rows:
        if r["name"] is None:
            continue
        deps[r["name"].lower()]
        for entry in r["depends_on"] or []:
            if entry is not None and entry.lower() in defined:
                deps[r["name"].lower()].add(entry.lower())
    return defined, deps


def _bfs(starts, step):
    dist = {s: 0 for s in starts}
    frontier = list(starts)
    while frontier:
        nxt = []
        for node in frontier:
            for other in step.get(node, ()):
                if other not in dist:
                    dist[other] = dist[node] + 1
                    nxt.append(other)
        frontier = nxt
    return dist


def _reverse(deps):
    rev = collections.defaultdict(set)
    for child, parents in deps.items():
        for p in parents:
            rev[p].add(child)
    return rev


@pytest.mark.parametrize("name", DATASETS)
def test_downstream_and_upstream_match_bfs(spark, data_root, name):
    folder = os.path.join(data_root, name)
    defined, deps = _graph(_nodes(folder))
    seeds = {r["name"].lower() for r in _nodes(folder) if r["name"] and r["name"].endswith("000")}
    down = {k: v for k, v in _bfs(seeds, _reverse(deps)).items() if k not in seeds}
    up = {k: v for k, v in _bfs(seeds, deps).items() if k not in seeds}
    assert dict(jobs.downstream_impact(spark, folder).collect()) == down
    assert dict(jobs.upstream_prerequisites(spark, folder).collect()) == up


@pytest.mark.parametrize("name", DATASETS)
def test_failed_run_impact_matches_bfs(spark, data_root, name):
    folder = os.path.join(data_root, name)
    defined, deps = _graph(_nodes(folder))
    runs = pq.read_table(os.path.join(folder, "job_runs.parquet")).to_pylist()

    def rank(r):
        started, completed = r["started_at"], r["completed_at"]
        return (started is not None, started or 0, completed is not None, completed or 0, r["run_id"])

    latest = {}
    for r in runs:
        key = r["job_name"].lower()
        if key not in latest or rank(r) > rank(latest[key]):
            latest[key] = r
    failed = sorted(k for k, r in latest.items() if r["status"] == "Failed" and k in defined)
    rev = _reverse(deps)
    expected = {(f, n, h) for f in failed for n, h in _bfs([f], rev).items() if n != f}
    got = {tuple(r) for r in jobs.failed_run_impact(spark, folder).collect()}
    assert got == expected


def _longest_levels(deps):
    """Longest-chain level of every job not on or below a cycle; the rest separately."""
    level, state = {}, {}

    def visit(node):
        if state.get(node) == "done":
            return level.get(node)
        if state.get(node) == "active":
            return None
        state[node] = "active"
        best = 0
        ok = True
        for p in deps.get(node, ()):
            lv = visit(p)
            if lv is None:
                ok = False
            else:
                best = max(best, lv + 1)
        state[node] = "done"
        if ok:
            level[node] = best
        return level.get(node)

    for node in list(deps):
        visit(node)
    return level, set(deps) - set(level)


def test_quantiles_and_distinct_estimates_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    silver = jobs.transform_trades(spark, folder).collect()
    by_group = collections.defaultdict(list)
    for r in silver:
        by_group[(r["executed_at"].date(), r["desk"])].append(float(r["notional"]))
    for r in jobs.notional_quantiles_by_desk(spark, folder).collect():
        values = by_group[(r["trade_date"], r["desk"])]
        n = len(values)
        assert r["trade_count"] == n
        for col, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            v = r[col]
            assert sum(x < v for x in values) <= q * n + 0.01 * n + 1
            assert sum(x <= v for x in values) >= q * n - 0.01 * n - 1
    lines = jobs.read_landing_json(spark, folder).collect()
    exact = collections.defaultdict(set)
    count = collections.Counter()
    for r in lines:
        day = r["landed_at"].date()
        count[day] += 1
        if r["trade_id"] is not None:
            exact[day].add(r["trade_id"])
    for r in jobs.approx_distinct_trades_by_landing_day(spark, folder).collect():
        assert r["lines"] == count[r["landing_date"]]
        assert abs(r["approx_trades"] - len(exact[r["landing_date"]])) <= max(1, 0.05 * len(exact[r["landing_date"]]))
