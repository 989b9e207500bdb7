"""The prefix tree of conversations against one built plainly, for any number of shards. All chat turns are made up for these tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from logweave.llm.conversation_tree import conversation_tree

TURNS = "conv_id long, turns array<struct<role:string,text:string>>, key string"


def tree(spark, convs, **settings):
    rows = conversation_tree(spark.createDataFrame([(i, t, "clash") for i, t in convs], TURNS), **settings).collect()
    found = {(r["least"], r["depth"]): (r["parent_least"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved"], r["ends"]) for r in rows}
    assert len(found) == len(rows)
    return found


def plain_tree(convs):
    members, after = defaultdict(list), defaultdict(set)
    for i, turns in convs:
        turns = tuple((t and t[0] or "", t and t[1] or "") for t in turns or [])
        for d in range(len(turns) + 1):
            members[turns[:d]].append((i, len(turns)))
            if d:
                after[turns[: d - 1]].add(turns[:d])

    def below(node):
        return [node, *(x for child in after[node] for x in below(child))]

    nodes = {}
    for node, ids in members.items():
        ends = ",".join(str(i) for i, size in sorted(ids) if size == len(node))
        nodes[min(ids)[0], len(node)] = (
            min(members[node[:-1]])[0] if node else None, len(ids), len(after[node]), sum(not after[x] for x in below(node)),
            sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below(node) if x), hashlib.sha256(ends.encode()).hexdigest())
    return nodes


@pytest.mark.parametrize("turns_in_shard", [10, 60, 100_000])
def test_equals_a_plain_tree(spark, turns_in_shard):
    pick = random.Random(3)
    convs = [(i, [(pick.choice(["user", "tool"]), pick.choice(["yes", "no way", ""])) for _ in range(pick.randrange(6))]) for i in range(100)]
    convs += [(i, [("user", "hello there"), ("assistant", "hi")]) for i in range(100, 180)]  # a third of all: one node spans shards
    convs += [(200, None), (201, []), (202, [None, ("user", None)]), (-5, [("user", "hello there")]), (203, [("user", "on")] * 300)]
    assert tree(spark, convs, turns_in_shard=turns_in_shard) == plain_tree(convs)


def test_odd_rows(spark):
    assert tree(spark, []) == {} == tree(spark, [(None, [("user", "hi")])])
    twice = tree(spark, [(7, [("user", "good day")])] * 2)
    assert twice[7, 1][1] == 2 and twice[7, 0][4] == 2
