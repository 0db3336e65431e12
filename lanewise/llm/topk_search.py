"""Exact top-k search by integer inner product, with MaxScore pruning.

The components of a vector are its terms.  Within a shard of candidates each
term has a largest possible contribution to a query's score.  Terms are taken by
this bound: a candidate that is best in none of the essential ones can't reach the
k-th best score so far.  These are summed for every candidate, and the others are
probed only while a candidate can still reach that score.
The best of each shard are then merged.
"""

import heapq
import math
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_SHARD = 8192
QUERIES_PER_BLOCK = 2048
SEEDED = 256  # candidates scored in full to get a first k-th best score
SCALE = 256
LARGEST_SCORE = 2**63 - 1
EXACT_IN_DOUBLES = 2.0**53  # whole numbers up to here, and sums of them, are exact as doubles


def is_usable(vector: str) -> Column:
    """Whether a vector is not null and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False))


class Shard:
    """Candidates of one shard, as whole numbers."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.least, self.most = self.vectors.min(axis=0), self.vectors.max(axis=0)
        self.by_term = np.ascontiguousarray(self.vectors.T)

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates, ties to the smaller id."""
        own = self.ids == query_id
        seeds = self.vectors[:SEEDED] @ query
        seeds = seeds[~own[:SEEDED]]
        threshold = np.partition(seeds, -k)[-k] if len(seeds) >= k else -np.inf

        bounds, floors = np.maximum(query * self.least, query * self.most), np.minimum(query * self.least, query * self.most)
        spread = bounds - floors
        terms = np.argsort(-spread, kind="stable")
        rest = np.cumsum(bounds[terms][::-1])[::-1]  # bound of a term and all after it
        # From the first term on with which all others can't lift the least score to the k-th best.
        essential = max(1, int(np.count_nonzero(floors.sum() + np.cumsum(spread[terms][::-1])[::-1] >= threshold)))

        partial = query[terms[:essential]] @ self.by_term[terms[:essential]]
        open_ = np.arange(len(self.ids))
        for start in range(essential, len(terms), 8):
            alive = partial + rest[start] >= threshold
            open_, partial = open_[alive], partial[alive]
            some = terms[start : start + 8]
            partial = partial + self.vectors[np.ix_(open_, some)] @ query[some]
        keep = ~own[open_]
        open_, partial = open_[keep], partial[keep]
        best = np.lexsort((self.ids[open_], -partial))[:k]
        return self.ids[open_[best]], partial[best]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column of numbers, padded with zeros to `width`."""
    column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def exact_terms(vector: np.ndarray) -> list[int]:
    """floor(256 * x) of each component as whole numbers of any size."""
    return [int(x) * SCALE if abs(x) >= EXACT_IN_DOUBLES else math.floor(x * SCALE) for x in vector.tolist()]


def search_shard(asked: tuple[np.ndarray, np.ndarray], held: tuple[np.ndarray, np.ndarray], k: int) -> Iterator[tuple[int, int, int]]:
    """(query id, candidate id, score) of at least the k best candidates for each query.

    Vectors with large components are compared by themselves with whole numbers of
    any size.  Scores beyond 64 bits are given as the largest or least ones.
    """
    (query_ids, queries), (ids, vectors) = asked, held
    limit = math.sqrt(EXACT_IN_DOUBLES / vectors.shape[1]) / SCALE - 1
    large_queries, large = (np.abs(x).max(axis=1) > limit for x in (queries, vectors))
    if not large.all():
        shard = Shard(ids[~large], np.floor(vectors[~large] * SCALE))
        for query_id, query in zip(query_ids[~large_queries].tolist(), np.floor(queries[~large_queries] * SCALE), strict=True):
            for i, score in zip(*shard.top(query_id, query, k), strict=True):
                yield query_id, int(i), int(score)
    for some_queries, some in ((large_queries, np.ones_like(large)), (~large_queries, large)):
        if some_queries.any() and some.any():
            candidates = [(i, exact_terms(vector)) for i, vector in zip(ids[some].tolist(), vectors[some], strict=True)]
            for query_id, query in zip(query_ids[some_queries].tolist(), map(exact_terms, queries[some_queries]), strict=True):
                scores = ((sum(map(operator.mul, query, terms)), -i) for i, terms in candidates if i != query_id)
                for score, i in heapq.nlargest(k, scores):
                    yield query_id, -i, max(-LARGEST_SCORE, min(score, LARGEST_SCORE))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The k candidates with the highest inner product for every query.

    Both tables have `vec_id` and `embedding`.  Components are scaled by 256 and
    rounded down, so scores are integers.  A query's own row, told by `vec_id`, is no
    candidate for it.  Returns `query_id`, `rank` from 1, `vec_id` and `score`; ties
    go to the smaller `vec_id`.  Null vectors and vectors with a null or non-finite
    component take no part.  Missing last components of shorter vectors count as zero.
    A score among the results that doesn't fit 64 bits is an error.
    Repeated rows are candidates of their own, and a repeated query's results are
    given once.

    Queries are dealt into blocks and candidates into shards, and each pair of a
    block and a shard is searched by itself.  Equal vectors spread over all shards.
    """
    n_queries, n_candidates = queries.count(), candidates.count()
    n_blocks, n_shards = n_queries // QUERIES_PER_BLOCK + 1, n_candidates // CANDIDATES_PER_SHARD + 1

    def cells(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        row = table.where(is_usable("embedding")).select("vec_id", F.col("embedding").cast("array<double>").alias("terms"))
        # Both sides' keys need the same type, or Spark deals equal ones to different tasks.
        return row.select(F.pmod(F.xxhash64("vec_id", "terms"), F.lit(n_own)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other), "vec_id", "terms")

    left = cells(queries.dropDuplicates(["vec_id"]), "block", n_blocks, "shard", n_shards).select("block", "shard", "vec_id", "terms")
    right = cells(candidates, "shard", n_shards, "block", n_blocks).select("block", "shard", "vec_id", "terms")

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int]] = []
        if asked.num_rows and held.num_rows:
            width = max(1, *(max(t["terms"].combine_chunks().value_lengths().to_pylist()) for t in (asked, held)))
            out = [*search_shard(*((t["vec_id"].to_numpy(), _matrix(t["terms"], width)) for t in (asked, held)), k)]
        columns = zip(*out, strict=True) if out else ([], [], [])
        return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    found = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    fits = F.abs("score") < LARGEST_SCORE
    score = F.when(fits, F.col("score")).otherwise(F.raise_error(F.lit("a score does not fit 64 bits")).cast("long"))
    return best.select("query_id", "rank", "vec_id", score.alias("score"))
