"""Exact top-k inner products by a uniform threshold in three phases.

A vector is cut into slices, and each block of rows lists its best partial scores per slice. The true
scores of these rows give every query a cutoff that its k-th best score can't be below. A row that
reaches the cutoff must reach an equal share of it in some slice, so only such rows are collected,
their missing slices are added, and the best ones are ranked.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 1024
ROW_BLOCK = 4096
SLICES = 2


def scaled_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, v): the vectors with each component x as floor(scale * x); without null, empty or non-finite ones."""
    wide = F.transform(vector_col, lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite).select(
        F.col(id_col).cast("long").alias("id"), F.transform(wide, lambda x: F.floor(x * scale)).alias("v"))


def partial_scores(queries: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """For each slice of the components, the integer inner products of all queries with all rows."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    kind = np.float64 if most < 2**52 else np.int64  # floats multiply faster and are exact up to there
    edges = np.linspace(0, queries.shape[1], SLICES + 1).astype(int)
    return [queries[:, a:b].astype(kind) @ rows[:, a:b].astype(kind).T for a, b in zip(edges, edges[1:], strict=False)]


def block_arrays(queries: pd.DataFrame, rows: pd.DataFrame) -> tuple[np.ndarray, list[np.ndarray]]:
    """(pairs that count, partial scores): a row isn't its own query's result."""
    parts = partial_scores(np.stack(queries["v"]), np.stack(rows["v"]))
    return queries["id"].to_numpy()[:, None] != rows["id"].to_numpy()[None, :], parts


def local_cutoffs(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each query the k-th best true score among the rows with the best partial scores of the block."""
    if queries.empty or len(rows) <= k:
        return pd.DataFrame({"id": [], "cutoff": []}).astype("int64")
    others, parts = block_arrays(queries, rows)
    low = min(p.min() for p in parts) - 1
    listed = np.zeros(others.shape, bool)
    for p in parts:
        np.put_along_axis(listed, np.argpartition(np.where(others, p, low), -k, axis=1)[:, -k:], True, axis=1)
    scores = np.where(listed & others, sum(parts), SLICES * low)
    return pd.DataFrame({"id": queries["id"], "cutoff": np.partition(scores, -k, axis=1)[:, -k].astype(np.int64)})


def sufficient_rows(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The block's best k rows of each query that reach its cutoff, with their true scores."""
    if queries.empty or rows.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
    others, parts = block_arrays(queries, rows)
    cutoff = queries["cutoff"].astype(float).fillna(-np.inf).to_numpy()[:, None]
    enough = others & np.logical_or.reduce([p * SLICES >= cutoff for p in parts])
    q, r = np.nonzero(enough)
    score = sum(p[q, r] for p in parts)
    reached = score >= cutoff[q, 0]
    q, vec, score = q[reached], rows["id"].to_numpy()[r[reached]], score[reached].astype(np.int64)
    order = np.lexsort((vec, -score, q))
    q, vec, score = q[order], vec[order], score[order]
    best = np.arange(len(q)) - np.searchsorted(q, q) < k
    return pd.DataFrame({"query_id": queries["id"].to_numpy()[q[best]], "vec_id": vec[best], "score": score[best]})


def top_scores(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64
) -> DataFrame:
    """Each query's `k` best rows by integer inner product: query_id, rank from 1, vec_id, score.

    Components x count as floor(scale * x). Queries are the rows of `vectors` that `is_query` holds for;
    their own id is no result. Equal scores rank by the smaller id. Vectors that are null, empty or hold
    a null or non-finite component take no part; vectors of different lengths are not compared. A query
    with fewer than `k` others gets them all. Repeated rows count once; of different vectors under one
    query id, the smallest is asked.
    """
    valid = scaled_vectors(vectors, id_col, vector_col, scale).distinct()
    asked = scaled_vectors(vectors.where(is_query), id_col, vector_col, scale).groupBy("id").agg(F.min("v").alias("v"))
    n_rows, n_asked = valid.count(), asked.count()
    row_blocks, query_blocks = max(1, math.ceil(n_rows / ROW_BLOCK)), max(1, math.ceil(n_asked / QUERY_BLOCK))

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return side.withColumns({"n": F.size("v"), own: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")}).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    keys = ["n", "query_block", "row_block"]
    rows = dealt(valid, "row_block", row_blocks, "query_block", query_blocks).groupBy(*keys)
    lists = dealt(asked, "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys).cogroup(rows).applyInPandas(
        lambda q, r: local_cutoffs(q, r, k), "id long, cutoff long")
    cutoffs = lists.groupBy("id").agg(F.max("cutoff").alias("cutoff"))
    asked = asked.join(cutoffs, "id", "left")
    found = dealt(asked, "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys).cogroup(rows).applyInPandas(
        lambda q, r: sufficient_rows(q, r, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
