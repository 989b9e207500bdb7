"""Graph algorithm jobs against brute-force Python versions on the smallest tables."""

from collections import defaultdict, deque

import duckdb
import numpy as np
import pytest

from logweave import jobs


def rows(sql, folder):
    con = duckdb.connect()
    for t in ("auth_log", "flow_log", "dns_log", "redteam_log", "proc_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_components_match_union_find(spark, folder):
    names = {r[0] for r in rows("""
        SELECT src_computer FROM auth_log UNION SELECT dst_computer FROM auth_log UNION SELECT computer FROM proc_log
        UNION SELECT src_computer FROM flow_log UNION SELECT dst_computer FROM flow_log
        UNION SELECT src_computer FROM dns_log UNION SELECT resolved_computer FROM dns_log
        UNION SELECT src_computer FROM redteam_log UNION SELECT dst_computer FROM redteam_log""", folder) if r[0] is not None}
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in rows("""SELECT src_computer, dst_computer FROM auth_log UNION ALL SELECT src_computer, dst_computer
        FROM flow_log UNION ALL SELECT src_computer, resolved_computer FROM dns_log""", folder):
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[ra] = rb
    groups = defaultdict(list)
    for n in names:
        groups[find(n)].append(n)
    want = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode("utf-8"))
        for m in members:
            want[m] = (smallest, len(members))
    got = {r.computer: (r.component, r.size) for r in jobs.computer_components(spark, folder).collect()}
    assert got == want


def _bfs(adj, sources):
    dist = {s: 0 for s in sources}
    q = deque(sources)
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return dist


def test_reachable_matches_bfs(spark, folder):
    adj = defaultdict(set)
    for a, b in rows("SELECT src_computer, dst_computer FROM auth_log WHERE outcome = 'Success' AND "
                     "src_computer IS NOT NULL AND dst_computer IS NOT NULL AND src_computer <> dst_computer", folder):
        adj[a].add(b)
    sources = {r[0] for r in rows("SELECT src_computer FROM redteam_log WHERE src_computer IS NOT NULL", folder)}
    got = {r.computer: r.hops for r in jobs.reachable_from_compromise(spark, folder).collect()}
    assert got == _bfs(adj, list(sources))


def test_hops_to_busiest_target_match_reverse_bfs(spark, folder):
    target = rows("SELECT dst_computer FROM auth_log WHERE dst_computer IS NOT NULL GROUP BY 1 "
                  "ORDER BY count(*) DESC, dst_computer LIMIT 1", folder)[0][0]
    radj = defaultdict(set)
    for a, b in rows("SELECT src_computer, dst_computer FROM auth_log WHERE src_computer IS NOT NULL AND "
                     "dst_computer IS NOT NULL AND src_computer <> dst_computer", folder):
        radj[b].add(a)
    got = {r.computer: r.hops for r in jobs.hops_to_busiest_target(spark, folder).collect()}
    assert got == _bfs(radj, [target])


def test_time_respecting_spread_matches_layered_relaxation(spark, folder):
    edges = rows("SELECT DISTINCT src_computer, dst_computer, time FROM auth_log WHERE outcome = 'Success' AND "
                 "time IS NOT NULL AND src_computer IS NOT NULL AND dst_computer IS NOT NULL "
                 "AND src_computer <> dst_computer", folder)
    best = {}
    for node, t in rows("SELECT dst_computer, time FROM redteam_log WHERE time IS NOT NULL AND "
                        "src_computer IS NOT NULL AND dst_computer IS NOT NULL", folder):
        best[node] = min(best.get(node, t), t)
    hops = {n: 0 for n in best}
    k = 0
    while True:
        k += 1
        prev = dict(best)
        changed = False
        for c, x, t in edges:
            if c in prev and prev[c] <= t and (x not in best or t < best[x]):
                best[x] = t
                hops[x] = k
                changed = True
        if not changed:
            break
    got = {r.computer: (r.reached_time, r.hops) for r in jobs.time_respecting_spread(spark, folder).collect()}
    assert got == {n: (best[n], hops[n]) for n in best}


def test_pagerank_matches_dense_power_iteration(spark, folder):
    names = sorted({r[0] for r in rows("SELECT src_computer FROM auth_log UNION SELECT dst_computer FROM auth_log",
                                       folder) if r[0] is not None})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    edges = rows("SELECT DISTINCT src_computer, dst_computer FROM auth_log WHERE src_computer IS NOT NULL AND "
                 "dst_computer IS NOT NULL AND src_computer <> dst_computer", folder)
    out = np.zeros(n)
    for a, _ in edges:
        out[idx[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n) + 0.85 * r[out == 0].sum() / n
        for a, b in edges:
            new[idx[b]] += 0.85 * r[idx[a]] / out[idx[a]]
        if np.abs(new - r).sum() < 1e-15:
            r = new
            break
        r = new
    got = {row.computer: row.rank for row in jobs.computer_pagerank(spark, folder).collect()}
    assert set(got) == set(names)
    for name in names:
        assert got[name] == pytest.approx(r[idx[name]], rel=1e-4)


def test_label_propagation_separates_disconnected_groups(spark):
    from logweave.operators.graph_algorithms import label_propagation

    # Two groups of computers (items) sharing users (members), with no link between them.
    rows_ = [(1, 10), (1, 11), (2, 11), (2, 12), (3, 20), (3, 21), (4, 21)]
    df = spark.createDataFrame(rows_, "member long, item long")
    labels = {r.item: r.label for r in label_propagation(df).collect()}
    assert labels[10] == labels[11] == labels[12]
    assert labels[20] == labels[21]
    assert labels[10] != labels[20]


def test_label_propagation_ignores_an_account_that_is_everywhere(spark):
    from logweave.operators.graph_algorithms import label_propagation

    groups = [(m, i) for m in range(1, 5) for i in range(10, 14)] + [(m, i) for m in range(5, 9) for i in range(20, 24)]
    service = [(99, i) for i in [*range(10, 14), *range(20, 24)]]
    df = spark.createDataFrame(groups + service, "member long, item long")
    labels = {r.item: r.label for r in label_propagation(df).collect()}
    assert len({labels[i] for i in range(10, 14)}) == len({labels[i] for i in range(20, 24)}) == 1
    assert labels[10] != labels[20]
