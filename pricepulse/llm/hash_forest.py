"""Approximate nearest neighbours with a hash-prefix forest.

A tree gives every vector a long string of bits, the sides of random planes on
which it lies, and keeps the vectors sorted by it.  A query descends each tree
to the longest prefix that any vector shares with it, then ascends in all trees
at once, one bit at a time, until enough candidates lie under the prefixes.
Candidates are ranked by their exact cosine.

Vectors are dealt into shards and queries into blocks, each of a bounded size;
a task searches one block in the forest of one shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepulse.llm.common import stored

TREES = 24
DEPTH = 32
SHARD_ROWS = 20_000
BLOCK_ROWS = 2_000
# Candidates a search asks for, as a share of a shard and with repeats over the trees.  Vectors without clear
# neighbours need many: the share is what keeps at least nine in ten true neighbours on directionless data.
CANDIDATES = 1.0


def usable(vector: str) -> Column:
    """Whether a vector can be compared: not null, all components finite, not zero."""
    values = F.col(vector)
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(values, lambda x: x != 0), F.lit(False))


class Forest:
    """Sorted arrays of hash strings over the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.size = len(vectors)
        self.planes = [draw.standard_normal((vectors.shape[1], DEPTH)) for _ in range(trees)]
        hashes = [self._hash(vectors, p) for p in self.planes]
        self.order = [np.argsort(h, kind="stable") for h in hashes]
        self.sorted = [h[o] for h, o in zip(hashes, self.order, strict=True)]

    @staticmethod
    def _hash(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return ((vectors @ planes > 0) * (1 << np.arange(DEPTH - 1, -1, -1, dtype=np.int64))).sum(axis=1)

    def candidates(self, queries: np.ndarray, wanted: int, least: int) -> Iterator[np.ndarray]:
        """For each query the rows under the longest prefixes that give enough of them.

        That is ``wanted`` over all trees, among which rows repeat, and ``least`` in one tree, so that copies of the
        query don't hide all others.
        """
        hashes = [self._hash(queries, p) for p in self.planes]
        low = np.zeros((len(self.planes), len(queries)), np.int64)
        high = np.full_like(low, self.size)
        open_ = np.ones(len(queries), bool)
        for dropped in range(DEPTH + 1):
            for t, (ordered, h) in enumerate(zip(self.sorted, hashes, strict=True)):
                prefix = h[open_] >> dropped
                low[t, open_] = np.searchsorted(ordered, prefix << dropped)
                high[t, open_] = np.searchsorted(ordered, (prefix + 1) << dropped)
            open_ = open_ & (((high - low).sum(axis=0) < wanted) | ((high - low).max(axis=0) < min(least, self.size)))
            if not open_.any():
                break
        for q in range(len(queries)):
            under = np.zeros(self.size, bool)
            for t, order in enumerate(self.order):
                under[order[low[t, q] : high[t, q]]] = True
            yield np.flatnonzero(under)


def _cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each row with the query; equal rows get equal values wherever they stand."""
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * math.sqrt((query * query).sum()))


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of a shard found for each query, itself left out; ties go to the smaller id."""
    # Scaled by its largest component, a vector keeps its direction and its squares stay finite.
    vectors, queries = (m / np.abs(m).max(axis=1, keepdims=True) for m in (vectors, queries))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found, own = [], np.unique(ids, return_counts=True)[1].max()
    candidates = Forest(vectors).candidates(queries, math.ceil(CANDIDATES * len(ids)), k + own)
    for query_id, query, rows in zip(query_ids, queries, candidates, strict=True):
        rows = rows[ids[rows] != query_id]
        near = units[rows] @ (query / np.linalg.norm(query))
        if len(rows) > k:
            near_enough = near >= np.partition(near, -k)[-k] - 1e-9
            rows = rows[near_enough]
        scores = _cosines(vectors[rows], query)
        best = np.lexsort((ids[rows], -scores))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows][best], "score": scores[best]}))
    return pd.concat(found, ignore_index=True)


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0), F.lit(n - 1))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries among its rows.  Nearness is the
    cosine, ties go to the smaller id, and a query with fewer other vectors gets all of them.

    Vectors that are null, zero or hold null or non-finite components take no part, nor do rows without an id.
    Vectors are compared only with those of their own length.  A repeated row is found as often as it occurs;
    an id that has several vectors asks with the smallest.
    """
    rows = stored(
        vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
        .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("is_query"), F.size("embedding").alias("width")),
        "forest-vectors",
    )
    count, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = math.ceil(count / SHARD_ROWS) or 1, math.ceil(asked / BLOCK_ROWS) or 1
    place = F.xxhash64("vec_id", "embedding", F.monotonically_increasing_id())
    dealt = rows.withColumn("shard", F.pmod(place, F.lit(shards)).cast("int")).withColumn("block", F.explode(_numbers(blocks)))
    asking = rows.where("is_query").groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("width", F.size("embedding"))
    queries = asking.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("shard", F.explode(_numbers(shards)))

    def run(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_shard(shard["vec_id"].to_numpy(), np.stack(shard["embedding"]), block["vec_id"].to_numpy(), np.stack(block["embedding"]), k)

    keys = ["width", "shard", "block"]
    found = dealt.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(run, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
