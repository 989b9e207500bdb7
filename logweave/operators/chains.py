"""Chains of logons: a user hopping from computer to computer, each logon starting where the last one landed.

The longest chain that ends with a logon follows from the best chain that reached its source computer
shortly before, so each user's logons are read once in time order. The time is cut into slices in which no
user has too many logons; a slice hands on only the chains that the next one can still continue.
"""

from __future__ import annotations

from collections import defaultdict, deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.identifiers import hour_of
from logweave.operators.keys import union_all
from logweave.session import materialize

STEP = ["src_user", "time", "src_computer", "dst_computer"]
CHAINS = "src_user string, time int, src_computer string, dst_computer string, hops int, start_time int"


def longest_chains(times: list, sources: list, targets: list, known: list, window: int) -> list[tuple[int, int]]:
    """(hops, start) of the longest chain ending with each step of one user, steps in time order.

    Among chains of that length the earliest start counts. Steps whose result is `known` already are taken
    over. Per computer only arrivals that a later step could still prefer are remembered.
    """
    found: list[tuple[int, int]] = []
    arrivals: dict[str, deque] = defaultdict(deque)  # (time, hops, -start), best first
    waiting: list[int] = []  # steps of the current second: they can't follow each other
    for i, (time, source) in enumerate(zip(times, sources, strict=True)):
        if waiting and times[waiting[0]] < time:
            for k in waiting:
                reached, new = arrivals[targets[k]], (times[k], found[k][0], -found[k][1])
                while reached and reached[-1][1:] <= new[1:]:
                    reached.pop()
                reached.append(new)
            waiting.clear()
        if known[i] is None:
            before = arrivals.get(source, ())
            while before and before[0][0] < time - window:
                before.popleft()
            found.append((before[0][1] + 1, -before[0][2]) if before else (1, time))
        else:
            found.append(known[i])
        waiting.append(i)
    return found


def time_slices(steps: DataFrame, most_steps: int) -> list[int]:
    """Where to cut the time, on full hours, so that no user has over `most_steps` steps between two cuts.

    Only a single hour can hold more. The driver gets one number per hour.
    """
    by_hour = steps.groupBy("src_user", hour_of("time").alias("hour")).count().groupBy("hour").agg(F.max("count").alias("most"))
    cuts, filled = [], 0
    for row in by_hour.orderBy("hour").collect():
        if filled and filled + row["most"] > most_steps:
            cuts.append(row["hour"] * 3600)
            filled = 0
        filled += row["most"]
    return cuts


def lateral_movement_chains(auth: DataFrame, window: int = 3600, min_hops: int = 3, most_steps: int = 2_000_000) -> DataFrame:
    """Successful logons that end a chain of `min_hops` or more, with its length and earliest start.

    A logon goes on from one of the same user that landed on its source computer 1 to `window` seconds
    earlier. Repeated rows count once; rows with a null part, or within one computer, are no steps. Chains
    may have any length.
    """
    steps = auth.where((F.col("outcome") == "Success") & (F.col("src_computer") != F.col("dst_computer"))).select(*STEP)
    steps = materialize(steps.dropna().distinct(), "chain-steps")

    def follow(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("time")
        time, source, target, hops, start = (rows.column(c).to_pylist() for c in ("time", "src_computer", "dst_computer", "hops", "start_time"))
        known = [None if h is None else (h, s) for h, s in zip(hops, start, strict=True)]
        found = longest_chains(time, source, target, known, window)
        columns = [rows.column(c) for c in STEP] + [pa.array([f[k] for f in found], pa.int32()) for k in (0, 1)]
        return pa.table(columns, [*STEP, "hops", "start_time"])

    new = steps.withColumns({"hops": F.lit(None).cast("int"), "start_time": F.lit(None).cast("int")})
    edges = [None, *time_slices(steps, most_steps), None]
    slices: list[DataFrame] = []
    for first, end in zip(edges, edges[1:], strict=False):
        part = new
        if end is not None:
            part = part.where(F.col("time") < end)
        if first is not None:
            # A chain may also go on from logons of a slice before the last one, if slices are short.
            open_chains = [s.where(F.col("time") >= first - window) for s in slices]
            part = union_all([part.where(F.col("time") >= first), *open_chains])
        done = part.groupBy("src_user").applyInArrow(follow, CHAINS)
        slices.append(materialize(done if first is None else done.where(F.col("time") >= first), "chain-slice"))
    return union_all(slices).where(F.col("hops") >= min_hops)
