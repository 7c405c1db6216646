"""Exact top-k inner-product search with a pivot table.

Vectors are lifted onto a sphere by one more coordinate, which turns the largest inner product
into the smallest distance.  Distances from every vector to some pivots are stored; by the triangle
inequality the largest difference between a query's and a vector's distance to a pivot is
a lower bound of their own distance.  Candidates are evaluated in the order of that bound, and a
query stops as soon as the next bound exceeds its k-th best distance.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 4_000
RESULT = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Distinct (vec_id, v): every component x as the integer floor(scale * x).

    Vectors that are null, or hold a null or non-finite component, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
        .where(finite)
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))
        .distinct()
    )


def search_block(queries: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, query_ids: np.ndarray, k: int, pivots: int):
    """The k best rows of one block for each query: (query index, row index, score).

    Rows with the query's own id take no part.  Scores are exact integers; the bounds allow for rounding.
    """
    norms = (rows * rows).sum(axis=1)
    top = norms.max()
    lifted = np.column_stack([rows, np.sqrt(top - norms)])
    flat = np.column_stack([queries, np.zeros(len(queries))])
    chosen = lifted[np.unique(np.linspace(0, len(rows) - 1, pivots).astype(int))]

    def distances(x: np.ndarray) -> np.ndarray:
        square = (x * x).sum(axis=1)[:, None] + (chosen * chosen).sum(axis=1) - 2 * x @ chosen.T
        return np.sqrt(np.maximum(square, 0))

    table, to_pivots = distances(lifted).T.copy(), distances(flat)
    slack = 1e-6 * (math.sqrt(top) + 1)
    for q, query in enumerate(queries):
        bound = np.zeros(len(rows))
        for own, column in zip(to_pivots[q], table):
            np.maximum(bound, np.abs(column - own), out=bound)
        order = np.argsort(bound, kind="stable")
        length = float(query @ query) + top
        best_rows, best_scores, at, step = np.zeros(0, int), np.zeros(0), 0, max(4 * k, 256)
        while at < len(order):
            if len(best_scores) == k:
                # distance**2 = length - 2 * score: no later row can reach the k-th score.
                reach = math.sqrt(max(length - 2 * best_scores[-1], 0)) + slack
                if bound[order[at]] > reach:
                    break
            part = order[at : at + step]
            part = part[row_ids[part] != query_ids[q]]
            best_rows = np.concatenate([best_rows, part])
            best_scores = np.concatenate([best_scores, rows[part] @ query])
            keep = np.lexsort([row_ids[best_rows], -best_scores])[:k]
            best_rows, best_scores = best_rows[keep], best_scores[keep]
            at += step
            step *= 2
        yield np.full(len(best_rows), q), best_rows, best_scores


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = 32) -> DataFrame:
    """The k rows with the highest integer inner product with each query row, ties to the smaller id.

    Returns query_id, rank (from 1), vec_id and score; fewer than k rows if there are fewer others.
    Queries and rows are dealt into blocks of bounded size, and every pair of blocks is searched by
    one task, so no task holds more than a block of each.  Rows that repeat id and vector count
    once; an id with several vectors takes part with its best one.  All vectors must have the
    same length.
    """
    rows = quantised(vectors)
    total = rows.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    row_blocks, query_blocks = -(-total[0] // ROWS_PER_BLOCK) or 1, -(-total[1] // QUERIES_PER_BLOCK) or 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "v"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = rows.where(is_query).withColumn("q", block(query_blocks)).select("*", every(row_blocks).alias("r"))
    right = rows.withColumn("r", block(row_blocks)).select("*", every(query_blocks).alias("q"))

    def search(queries: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(others):
            ids, other_ids = queries.column("vec_id").to_numpy(), others.column("vec_id").to_numpy()
            v, w = (
                t.column("v").combine_chunks().flatten().to_numpy().reshape(len(t), -1).astype(float)
                for t in (queries, others)
            )
            found = [
                (ids[q], other_ids[r], s.astype(np.int64)) for q, r, s in search_block(v, w, other_ids, ids, k, pivots)
            ]
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    found = left.groupBy("q", "r").cogroup(right.groupBy("q", "r")).applyInArrow(search, RESULT)
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
