"""Exact search for the vectors with the highest inner product, by M-trees.

Vectors become integers. One more coordinate gives all of them the same length,
after which the highest inner product with a query is the smallest distance to
it. Each shard of the vectors is an M-tree of two levels of pages: every page has a
routing vector, a covering radius and its distance to the page above. A query opens
pages best first, by the least distance that the triangle inequality allows. It skips
the rest once that exceeds its k-th best, and stored distances rule out pages
without computing their own. Blocks of queries search the shards side by side, and the
best of each are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyrisk.llm.stored import stored

SHARD_VECTORS = 8192
BLOCK_QUERIES = 1024
PAGE_VECTORS = 128
#: Distances are computed in floating point; a bound must exceed the best by this much to rule a page out.
_SLACK = 1e-6


@dataclass
class MTree:
    """Pages of one shard; entries of a page lie together."""

    ids: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    routing: np.ndarray
    radius: np.ndarray
    parent: np.ndarray
    parent_distance: np.ndarray
    upper: np.ndarray
    longest: float


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1)[None, :] - 2 * x @ y.T
    return np.sqrt(np.maximum(squares, 0))


def build_tree(ids: np.ndarray, vectors: np.ndarray, longest: float) -> MTree:
    """Build the pages of a shard. ``longest`` is the largest squared length of any vector of the corpus."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order].astype(float)
    points = np.column_stack([vectors, np.sqrt(np.maximum(longest - (vectors * vectors).sum(axis=1), 0))])
    routing = np.unique(points[:: max(PAGE_VECTORS // 2, 1)], axis=0)
    nearest = np.argmin(_distances(points, routing), axis=1)
    order = np.argsort(nearest, kind="stable")
    nearest, ids, vectors, points = nearest[order], ids[order], vectors[order], points[order]
    # A routing vector that attracts very many entries, such as copies, gets several pages.
    begins = np.flatnonzero(np.concatenate([[True], nearest[1:] != nearest[:-1]]))
    starts = np.concatenate([np.arange(a, b, PAGE_VECTORS) for a, b in zip(begins, [*begins[1:], len(ids)])])
    routing = routing[nearest[starts]]
    own = np.sqrt(((points - np.repeat(routing, np.diff(np.append(starts, len(ids))), axis=0)) ** 2).sum(axis=1))
    radius = np.maximum.reduceat(own, starts)
    upper = np.unique(routing[:: max(int(np.sqrt(len(routing))), 1)], axis=0)
    between = _distances(routing, upper)
    parent = between.argmin(axis=1)
    return MTree(ids, vectors, starts, routing, radius, parent, between[np.arange(len(routing)), parent], upper, longest)


def search_tree(tree: MTree, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the ``k`` best entries for each query; places without one hold -inf."""
    queries = queries.astype(float)
    n, pages = len(queries), len(tree.starts)
    ends = np.append(tree.starts[1:], len(tree.ids))
    length = (queries * queries).sum(axis=1)
    points = np.column_stack([queries, np.zeros(n)])
    to_upper = _distances(points, tree.upper)
    # |d(q, parent) - d(parent, page)| <= d(q, page): a bound that needs no distance to the page.
    bound = np.abs(to_upper[:, tree.parent] - tree.parent_distance) - tree.radius
    order = np.argsort(bound, axis=1)
    best = np.full((n, k), -np.inf)
    names = np.full((n, k), np.iinfo(np.int64).max)
    going = np.arange(n)
    for step in range(pages):
        # Distance of the k-th best so far; a page farther away, even by its nearest entry, can't matter.
        limit = np.sqrt(np.maximum(length[going] + tree.longest - 2 * best[going, -1], 0)) * (1 + _SLACK) + _SLACK
        page = order[going, step]
        going, page, limit = (x[bound[going, page] <= limit] for x in (going, page, limit))
        if not len(going):
            break
        by_page = np.argsort(page, kind="stable")
        begins = np.flatnonzero(np.concatenate([[True], np.diff(page[by_page]) > 0]))
        for a, b in zip(begins, [*begins[1:], len(by_page)]):
            p, own = page[by_page[a]], going[by_page[a:b]]
            near = _distances(points[own], tree.routing[p : p + 1])[:, 0] - tree.radius[p] <= limit[by_page[a:b]]
            own = own[near]
            if not len(own):
                continue
            entries = slice(tree.starts[p], ends[p])
            scores = queries[own] @ tree.vectors[entries].T
            scores[query_ids[own][:, None] == tree.ids[entries][None, :]] = -np.inf
            better = scores.max(axis=1) >= best[own, -1]
            own, scores = own[better], scores[better]
            scores = np.concatenate([best[own], scores], axis=1)
            ids = np.concatenate([names[own], np.broadcast_to(tree.ids[entries], (len(own), entries.stop - entries.start))], axis=1)
            first = np.lexsort((ids, -scores), axis=1)[:, :k]
            best[own], names[own] = np.take_along_axis(scores, first, axis=1), np.take_along_axis(ids, first, axis=1)
    return names, best


def _search(k: int, longest: float):
    def search(part: pd.DataFrame) -> pd.DataFrame:
        entries = part[~part["is_query"]]
        tree = build_tree(entries["id"].to_numpy(np.int64), np.stack(entries["vector"]), longest)
        found = []
        queries = part[part["is_query"]]
        for i in range(0, len(queries), BLOCK_QUERIES):
            own = queries.iloc[i : i + BLOCK_QUERIES]
            ids, scores = search_tree(tree, own["id"].to_numpy(np.int64), np.stack(own["vector"]), k)
            there = np.isfinite(scores)
            asked = np.repeat(own["id"].to_numpy(np.int64), there.sum(axis=1))
            found.append(pd.DataFrame({"query_id": asked, "vec_id": ids[there], "score": scores[there].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    return search


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query row.

    Components become floor(``scale`` * x); the product of those integers is the
    score, exact up to 2**53. Ties go to the smaller id, and a row is no answer to
    its own id. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    Vectors that are missing, empty or hold missing or non-finite components
    take no part, nor do rows without an id; vectors are compared only with those of
    the same length. With fewer than ``k`` others, all are returned.
    """
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    usable = stored(
        vectors.where(F.col(id_col).isNotNull() & (F.size(x) > 0) & finite).select(
            F.col(id_col).cast("long").alias("id"),
            F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("asks"),
        ),
        "integer-vectors",
    )
    square = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)
    shapes = usable.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"), F.max(square).alias("longest")).collect()
    if not shapes:
        return usable.selectExpr("id AS query_id", "0 AS rank", "id AS vec_id", "id AS score").limit(0)
    shards = F.lit(1)
    for s in shapes:
        shards = F.when(F.size("vector") == s["length"], F.lit(-(-s["n"] // SHARD_VECTORS))).otherwise(shards)
    row = usable.select("id", "vector", "asks", F.size("vector").alias("length"), shards.cast("int").alias("shards"))
    entries = row.select("id", "vector", F.lit(False).alias("is_query"), "length", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int").alias("shard"))
    queries = row.where("asks").select(
        "id", "vector", F.lit(True).alias("is_query"), "length", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    )
    found = (
        entries.union(queries)
        .groupBy("length", "shard")
        .applyInPandas(_search(k, max(s["longest"] for s in shapes)), "query_id long, vec_id long, score long")
    )
    return found.selectExpr(
        "query_id", "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank", "vec_id", "score"
    ).where(F.col("rank") <= k)
