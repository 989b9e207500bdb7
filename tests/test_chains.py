"""Chains of logons against a search of all chains, also when the time is cut into many slices."""

import random

import pytest

from logweave.operators.chains import lateral_movement_chains

LOG = "time int, src_user string, dst_user string, src_computer string, dst_computer string, outcome string"


def all_chains(rows, window, min_hops):
    steps = sorted({(t, u, s, d) for t, u, _, s, d, o in rows if o == "Success" and None not in (t, u, s, d) and s != d})
    best = {}
    for step in steps:
        t, u, s, _ = step
        before = [best[b] for b in steps if b[1] == u and b[3] == s and t - window <= b[0] < t]
        most = max((h for h, _ in before), default=0)
        best[step] = (most + 1, min(start for h, start in before if h == most) if before else t)
    return sorted((u, t, s, d, *found) for (t, u, s, d), found in best.items() if found[0] >= min_hops)


@pytest.mark.parametrize("most_steps", [25, 10**6])
def test_equals_a_search_of_all_chains(spark, most_steps):
    pick = random.Random(2)
    computers = ["C1", "C2", "C3", "c3", "C4 "]
    rows = [(pick.randrange(40_000), "busy" if i % 3 == 0 else f"U{i % 9}", "x", pick.choice(computers), pick.choice(computers),
             pick.choice(["Success"] * 5 + ["Fail", None])) for i in range(900)]
    rows += rows[:50] + [(None, "busy", "x", "C1", "C2", "Success"), (5, None, "x", "C1", "C2", "Success"), (5, "busy", "x", None, "C2", "Success")]
    log = spark.createDataFrame(rows, LOG)
    found = lateral_movement_chains(log, window=1800, min_hops=2, most_steps=most_steps).collect()
    expected = all_chains(rows, 1800, 2)
    assert sorted(map(tuple, found)) == expected and max(r[4] for r in expected) > 5


def test_no_logons(spark):
    assert lateral_movement_chains(spark.createDataFrame([], LOG)).collect() == []
