"""Exact nearest neighbours by inner product, with Fagin's threshold algorithm.

Vectors become integers (``floor(SCALE * x)``), so scores are exact and ties are
real.  Queries and candidates are dealt into blocks of about ``BLOCK`` rows, and
every pair of blocks is one piece of work.  Within it, the candidates are sorted
once per dimension.  A query reads all lists from its good end (the top where its
component is positive, else the bottom), scores each candidate it meets for the
first time, and stops as soon as the best score that an unseen candidate could
still have, the sum over the lists of the last value read times the query's
component, is below the kth score found.  The blocks' answers are merged per query.

Work and memory of a task depend on the block size alone.  All pairs of blocks
have to be visited, so a search over N rows with Q queries moves
``N * Q / BLOCK`` rows: raise ``BLOCK`` with the executors' memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
BLOCK = 16_384
#: Rows that a query reads of each list at first; each further round reads twice as many.
FIRST_READ = 16


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, vector`` with components ``floor(SCALE * x)``; one row for each id.

    Null vectors and those with null or non-finite components are left out.
    """
    odd = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = rows.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~odd)
    scaled = F.transform(vector_col, lambda x: F.floor(F.lit(SCALE) * x.cast("double")).cast("long"))
    return whole.groupBy(F.col(id_col).alias("vec_id")).agg(F.max(scaled).alias("vector"))


def blocks_of(vectors: DataFrame, blocks: int, number: str, name: str) -> DataFrame:
    """One row per block: its number and its vectors as one array."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(number)
    return vectors.groupBy(block).agg(F.collect_list(F.struct("vec_id", "vector")).alias(name))


def matrix(rows: pa.ListScalar, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids, and vectors as rows; shorter vectors are filled up with zeros."""
    rows = rows.values
    ids = rows.field("vec_id").to_numpy()
    lists = rows.field("vector")
    lengths = lists.value_lengths().to_numpy()
    values = np.zeros((len(ids), width), np.int64)
    values[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return ids, values


def longest(rows: pa.ListScalar) -> int:
    return int(rows.values.field("vector").value_lengths().to_numpy().max())


class SortedLists:
    """Candidates sorted along every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids)
        self.ids, vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(vectors, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(vectors.T, self.order, axis=1)
        self.largest = int(np.abs(vectors).max(initial=0))
        self.vectors = vectors
        self.floats = vectors.astype(np.float64)

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates but ``own``, ties to smaller ids."""
        # Doubles are faster and exact as long as no sum can pass 2**53.
        small = self.largest * int(np.abs(query).sum()) < 2**53
        vectors, weights = (self.floats, query.astype(np.float64)) if small else (self.vectors, query)
        size, unseen = self.ids.size, self.ids != own
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        best, scores, read, depth = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, FIRST_READ
        while True:
            depth = min(depth, size)
            met = np.zeros(size, bool)
            met[self.order[up, size - depth : size - read]] = True
            met[self.order[down, read:depth]] = True
            if depth == size:
                met[:] = True  # also where the query has zeros only
            new = np.flatnonzero(met & unseen)
            unseen[new] = False
            best = np.concatenate([best, new])
            scores = np.concatenate([scores, (vectors[new] @ weights).astype(np.int64)])
            kept = np.lexsort((best, -scores))[:k]
            best, scores = best[kept], scores[kept]
            bound = query[up] @ self.sorted[up, size - depth] + query[down] @ self.sorted[down, depth - 1]
            if depth == size or (best.size == k and bound < scores[-1]):
                return self.ids[best], scores
            read, depth = depth, 2 * depth


def search_blocks(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, candidates in zip(batch.column(0), batch.column(1)):
                width = max(longest(queries), longest(candidates))
                lists = SortedLists(*matrix(candidates, width))
                for own, query in zip(*matrix(queries, width)):
                    ids, scores = lists.search(own, query, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(ids.size, own)), pa.array(ids), pa.array(scores)],
                        names=["query_id", "vec_id", "score"],
                    )

    return run


def nearest(
    rows: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row with ``is_query``, the k other rows of highest inner product.

    Ties go to smaller ids.  Rows with a null id or vector, or with null or non-finite components, take
    no part.  Of rows that share an id, the one with the largest vector counts.  Shorter vectors are
    filled up with zeros.  With fewer than k candidates, all are returned; other columns are left out.
    Scores are exact while they fit 64 bits.
    """
    vectors = integer_vectors(rows, id_col, vector_col)
    queries = integer_vectors(rows.where(is_query), id_col, vector_col)
    n_blocks = max(1, -(-rows.count() // BLOCK))
    n_parts = max(1, -(-rows.where(is_query).count() // BLOCK))
    candidates = blocks_of(vectors, n_blocks, "block", "candidates")
    asked = blocks_of(queries, n_parts, "part", "queries").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    found = (
        asked.join(candidates, "block")
        .select("queries", "candidates")
        .mapInArrow(search_blocks(k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
