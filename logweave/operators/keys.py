"""Identifier stacking and key-to-id lookups.

Lookups are inner equi-joins that swap natural keys for a surrogate id. The
dictionary side is broadcast only when its measured size is under the
session's limit; otherwise the join shuffles on the keys and adaptive
execution splits hot keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import broadcast_limit


def stack_identifiers(df: DataFrame, cols, out: str = "id") -> DataFrame:
    """Stack several identifier columns of one table into one column (one scan)."""
    return df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias(out))


def stack_pairs(df: DataFrame, pairs, names=("user", "computer")) -> DataFrame:
    """Stack several (user, computer) column pairs into two columns, keeping pairs together."""
    structs = [F.struct(F.col(u).alias(names[0]), F.col(c).alias(names[1])) for u, c in pairs]
    if len(structs) == 1:
        return df.select(F.col(pairs[0][0]).alias(names[0]), F.col(pairs[0][1]).alias(names[1]))
    return df.select(F.inline(F.array(*structs)))


def union_all(dfs) -> DataFrame:
    """N-way union by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def lookup_ids(
    df: DataFrame,
    mapping: DataFrame,
    on: dict[str, str],
    id_col: str,
    out: str,
    est_bytes: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Replace natural key columns of `df` by the id the mapping assigns them.

    `on` maps columns of `df` to key columns of `mapping`. The keys of `df`
    are dropped and `mapping[id_col]` is added as `out`. With `how='inner'`
    rows whose key is null or unknown disappear. The mapping is broadcast
    only when `est_bytes` is known and under the limit.
    """
    renamed = mapping.select(
        *[F.col(mk).alias(f"_k_{i}") for i, mk in enumerate(on.values())], F.col(id_col).alias("_id")
    )
    limit = broadcast_limit(df.sparkSession)
    if est_bytes is not None and 0 <= est_bytes <= limit:
        renamed = F.broadcast(renamed)
    cond = [df[dk] == renamed[f"_k_{i}"] for i, dk in enumerate(on.keys())]
    joined = df.join(renamed, cond, how)
    # The same projection of one dictionary in several roles lets Spark reuse one broadcast.
    return joined.drop(*[f"_k_{i}" for i in range(len(on))], *on.keys()).withColumnRenamed("_id", out)
