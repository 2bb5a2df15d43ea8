"""Exact nearest neighbours by inner product, from postings in order of impact.

Vectors are indexed in blocks. In a block, every component is a posting of its
dimension; postings of one dimension and one quantised size (the impact) form a
segment. A search adds up segments from the largest impact down, for many
queries at once. What is not yet added of a vector bounds how far its scores can
still move. The search stops when that proves all but a few vectors not to be
among the best; the scores of those few are then computed from the whole vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsentry.llm.ranking import best_rows, ranked

# Vectors of a block, queries that are sent to the tasks together, and those whose scores are added up at once.
BLOCK_VECTORS, SENT_QUERIES, SCORED_QUERIES = 8192, 16_384, 256
# Sizes of components that a block tells apart, at most.
IMPACTS = 64
# A search may stop when it is left with this many times the vectors asked for.
FEW = 8
# Rows that a task holds before it drops those that cannot be among the best.
HELD_ROWS = 1_000_000


def integer_vectors(table: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``key`` and the components of each usable vector, times ``scale`` and rounded down."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return table.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & F.forall(vector, finite)).select(
        F.col(key).alias("key"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    """The vectors as rows of ``dims`` numbers; shorter ones end in zeros, longer ones are cut."""
    whole = np.zeros((len(vectors), dims), np.int64)
    for row, v in zip(whole, vectors):
        row[:len(v)] = v[:dims]
    return whole


class ImpactIndex:
    """The postings of one block of vectors, the largest impact first."""

    def __init__(self, vectors: np.ndarray):
        row, dim = np.nonzero(vectors)  # zeros change no score
        size = np.abs(vectors[row, dim])
        impact = size // (size.max(initial=0) // IMPACTS + 1)
        order = np.lexsort((row, dim, -impact))
        self.vectors, self.rows = vectors, row[order]
        impact, dim = impact[order], dim[order]
        starts = np.flatnonzero((np.diff(impact, prepend=-1) != 0) | (np.diff(dim, prepend=-1) != 0))
        # Of each segment: its impact, dimension, and where its postings start and end.
        self.segments = list(zip(impact[starts], dim[starts], starts, np.append(starts[1:], len(row))))

    def candidates(self, queries: np.ndarray, keep: int) -> list[np.ndarray]:
        """For each query the vectors that may be among its ``keep`` best; all others are proven not to be."""
        n = len(self.vectors)
        if n <= keep * FEW or not self.segments:
            return [np.arange(n)] * len(queries)
        lengths = np.linalg.norm(queries.astype(np.float64), axis=1)
        columns = np.ascontiguousarray(queries.T, np.float32)
        sums = np.zeros((n, len(queries)), np.float32)
        left = (self.vectors.astype(np.float64) ** 2).sum(axis=1)  # squares of what is not added yet
        rounding = 1e-5 * np.sqrt(left.max())  # beyond what 32-bit sums can be off, for a query of length 1
        reach = np.sqrt(left.max())
        for i, (impact, dim, start, end) in enumerate(self.segments):
            rows = self.rows[start:end]
            part = self.vectors[rows, dim].astype(np.float64)
            sums[rows] += part.astype(np.float32)[:, None] * columns[dim]
            left[rows] -= part ** 2
            last = i + 1 == len(self.segments)
            if not last and (self.segments[i + 1][0] == impact or np.sqrt(left.max()) > reach / 2):
                continue  # a proof is only tried when the bound has halved
            open_ = np.sqrt(np.maximum(left, 0)) + rounding
            reach = open_.max()
            by_query = np.ascontiguousarray(sums.T)
            slack = lengths[:, None] * open_
            least = np.partition(by_query - slack, n - keep, axis=1)[:, n - keep]
            possible = by_query + slack >= least[:, None]
            if last or possible.sum() <= keep * FEW * len(queries):
                return [np.flatnonzero(p) for p in possible]


def search(vectors: DataFrame, queries: pd.DataFrame, top: int) -> DataFrame:
    """``query``, ``key`` and ``score`` of what each task finds best for ``queries`` among its ``vectors``."""
    dims = max(map(len, queries["vector"]))
    shared = vectors.sparkSession.sparkContext.broadcast((queries["key"].to_numpy(), matrix(queries["vector"], dims)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, asked = shared.value
        best, rows = [], 0
        for batch in batches:
            for at in range(0, len(batch), BLOCK_VECTORS):
                part = batch.iloc[at:at + BLOCK_VECTORS]
                keys, index = part["key"].to_numpy(), ImpactIndex(matrix(part["vector"], dims))
                for first in range(0, len(asked), SCORED_QUERIES):
                    several = asked[first:first + SCORED_QUERIES]
                    # One more than asked for, as the query's own vector may be among them.
                    for i, found in enumerate(index.candidates(several, top + 1), first):
                        found = found[keys[found] != names[i]]
                        scores = index.vectors[found] @ asked[i]
                        order = np.lexsort((keys[found], -scores))[:top]
                        best.append((np.full(len(order), names[i]), keys[found][order], scores[order]))
                        rows += len(order)
                    if rows > HELD_ROWS:
                        best = [tuple(best_rows(table(best), top).to_numpy().T)]
                        rows = len(best[0][0]) // 2
        if best:
            yield best_rows(table(best), top)

    def table(parts: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("query", "key", "score"), map(np.concatenate, zip(*parts)))))

    return vectors.mapInPandas(run, "query bigint, key bigint, score bigint")


def nearest_vectors(table: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding", scale: int = 64,
                    top: int = 20) -> DataFrame:
    """For each row where ``is_query`` holds, the ``top`` other rows with the highest inner product.

    Returns ``query``, ``rank``, ``key`` and ``score``. Vectors count as integers,
    each component times ``scale`` and rounded down. Equal scores go by ``key``, an
    integer. Vectors that are null or hold a null, NaN or infinite number take no
    part, nor do rows with a null ``key``; what a vector lacks in length counts as
    zeros. A row is never its own neighbour, nor are other rows with its key.
    """
    vectors = integer_vectors(table, key, vector, scale)
    queries = integer_vectors(table.where(is_query), key, vector, scale).dropDuplicates(["key"])
    turns = -(-queries.count() // SENT_QUERIES)
    found = [vectors.select(F.col("key").alias("query"), "key", F.lit(0).cast("bigint").alias("score")).limit(0)]
    for turn in range(turns):
        part = queries.where(F.pmod(F.xxhash64("key"), F.lit(turns)) == turn).toPandas()
        if len(part):
            found.append(search(vectors, part, top))
    return ranked(reduce(DataFrame.unionByName, found), top).select("query", "rank", "key", "score")
