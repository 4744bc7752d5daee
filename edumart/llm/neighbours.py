"""Approximate nearest neighbours with learned partitions.

On a bounded sample, a graph of nearest neighbours is cut into parts of equal size
that keep neighbours together, and a small network learns to tell a vector's part.
The network then deals out all vectors, and routes each query to its most probable
parts, where exact distances rank the candidates.  How many parts a query needs is
measured on the sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .batches import prepare


#: Vectors that the partitions are learned from at most.
SAMPLE_ROWS = 8000
#: Parts at most, and vectors per part at least.
PARTS, PART_ROWS = 32, 500
#: Share of the sample's neighbour links that the routed parts must hold.
ROUTED_RECALL = 0.98
#: Vectors, and queries, that one group of work compares on average at most.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 5_000


@dataclass
class Router:
    """A network with one hidden layer that gives a vector's probability of each part."""

    shift: np.ndarray
    scale: float
    hidden: np.ndarray
    out: np.ndarray
    probes: int

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """Part numbers by falling probability."""
        return np.argsort(-self._logits(vectors)[0], axis=1, kind="stable")

    def _logits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = _with_one((vectors - self.shift) / self.scale)
        h = _with_one(np.maximum(x @ self.hidden, 0))
        return h @ self.out, h, x


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((len(x), 1))], axis=1)


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other rows of each row, nearest first."""
    norms = (vectors**2).sum(axis=1)
    out = np.empty((len(vectors), k), dtype=np.int64)
    for i in range(0, len(vectors), 1000):
        far = norms[None, :] - 2 * vectors[i : i + 1000] @ vectors.T
        far[np.arange(len(far)), np.arange(i, i + len(far))] = np.inf
        near = np.argpartition(far, k - 1, axis=1)[:, :k]
        out[i : i + 1000] = np.take_along_axis(near, np.take_along_axis(far, near, 1).argsort(axis=1), 1)
    return out


def partition_graph(vectors: np.ndarray, graph: np.ndarray, parts: int, rng: np.random.Generator, rounds: int = 20) -> np.ndarray:
    """A part for every row: parts differ little in size, and few neighbours lie in different ones."""
    n = len(vectors)
    order = [np.arange(n)]
    while len(order) < parts:  # halves along the line between two far rows
        biggest = order.pop(int(np.argmax([len(o) for o in order])))
        x = vectors[biggest]
        a = x[((x - x[rng.integers(len(x))]) ** 2).sum(axis=1).argmax()]
        b = x[((x - a) ** 2).sum(axis=1).argmax()]
        side = (x @ (a - b)).argsort(kind="stable")
        order += [biggest[side[: len(side) // 2]], biggest[side[len(side) // 2 :]]]
    part = np.empty(n, dtype=np.int64)
    for p, rows in enumerate(order):
        part[rows] = p
    most = int(np.ceil(1.1 * n / parts))
    size = np.bincount(part, minlength=parts)
    rows = np.arange(n)
    for _ in range(rounds):  # rows follow their neighbours while there is room
        votes = np.zeros((n, parts))
        for j in range(graph.shape[1]):
            votes[rows, part[graph[:, j]]] += 1
            np.add.at(votes, (graph[:, j], part), 1)
        best = votes.argmax(axis=1)
        gain = votes[rows, best] - votes[rows, part]
        moved = 0
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if size[best[i]] < most:
                size[part[i]] -= 1
                size[best[i]] += 1
                part[i] = best[i]
                moved += 1
        if moved < n // 500:
            break
    return part


def learn_router(vectors: np.ndarray, parts: int, k: int = 10, epochs: int = 40, width: int = 128, seed: int = 7) -> Router:
    """Cut the neighbour graph of ``vectors`` into ``parts`` and learn to predict them."""
    rng = np.random.default_rng(seed)
    n, dims = vectors.shape
    shift = vectors.mean(axis=0)
    router = Router(shift, float(np.abs(vectors - shift).mean()) or 1.0, rng.normal(0, (2 / dims) ** 0.5, (dims + 1, width)), np.zeros((width + 1, parts)), 1)
    if parts == 1:
        return router
    graph = neighbour_graph(vectors, min(k, n - 1))
    part = partition_graph(vectors, graph, parts, rng)
    weights = [router.hidden, router.out]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for epoch in range(epochs):
        for rows in np.array_split(rng.permutation(n), -(-n // 256)):
            logits, h, x = router._logits(vectors[rows])
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), part[rows]] -= 1
            p /= len(rows)
            back = (p @ router.out[:-1].T) * (h[:, :-1] > 0)
            step += 1
            for i, grad in enumerate((x.T @ back, h.T @ p)):  # Adam
                first[i] += 0.1 * (grad - first[i])
                second[i] += 0.001 * (grad**2 - second[i])
                rate = 0.003 * (1 - epoch / epochs) / (1 - 0.9**step)
                weights[i] -= rate * first[i] / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    ranked = router.parts(vectors)
    place = np.empty_like(ranked)
    np.put_along_axis(place, ranked, np.arange(parts)[None, :].repeat(n, 0), axis=1)
    # Where in each row's list the part stands that holds its neighbour.
    depth = np.take_along_axis(place, ranked[graph, 0], axis=1)
    router.probes = int(np.quantile(depth, ROUTED_RECALL)) + 1
    return router


def _nearest(k: int):
    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(queries):
            ids, query_ids = candidates["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            x, q = (np.stack(f["vector"].to_numpy()).astype(np.float64) for f in (candidates, queries))
            norms = (x**2).sum(axis=1)
            for i in range(0, len(q), 200):
                rough = norms[None, :] - 2 * q[i : i + 200] @ x.T
                rough[query_ids[i : i + 200, None] == ids[None, :]] = np.inf
                last = min(k, len(ids)) - 1
                limit = np.partition(rough, last, axis=1)[:, last]
                slack = 1e-9 * (norms.max() + (q[i : i + 200] ** 2).sum(axis=1))
                for j in range(len(rough)):
                    near = np.flatnonzero((rough[j] <= limit[j] + slack[j]) & np.isfinite(rough[j]))
                    exact = np.sqrt(((x[near] - q[i + j]) ** 2).sum(axis=1))
                    best = np.lexsort((ids[near], exact))[:k]
                    found.append(pd.DataFrame({"query_id": query_ids[i + j], "vec_id": ids[near][best], "score": exact[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": int, "vec_id": int})

    return search


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) without vectors that are NULL, empty, zero or hold NULL or non-finite components."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
        .where(finite & F.exists(vector, lambda v: v != 0)).select("vec_id", vector.alias("vector"))
    )


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found vectors of each query, by Euclidean distance.

    ``vectors`` and ``queries`` have (vec_id, embedding); a vector with the query's own id is
    no candidate.  Ties go to the smaller vec_id, and rows that repeat a vec_id count once.  Unusable
    vectors (see ``usable_vectors``) take no part, and neither do those of another length
    than most; of equally frequent lengths, the longest counts.  An empty table gives an empty result.
    """
    prepare(vectors.sparkSession)
    rows = usable_vectors(vectors)
    lengths = rows.groupBy(F.size("vector").alias("dims")).count()
    dims, n = lengths.orderBy(F.desc("count"), F.desc("dims")).first() or (0, 0)
    rows = rows.where(F.size("vector") == dims)
    sample = [r.vector for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").collect()]
    parts = max(1, min(PARTS, len(sample) // 100, n // PART_ROWS))
    router = learn_router(np.array(sample), parts) if sample else Router(np.zeros(0), 1.0, np.zeros((1, 1)), np.zeros((2, 1)), 1)

    @F.pandas_udf("array<int>")
    def likely_parts(column: pd.Series) -> pd.Series:
        return pd.Series(list(router.parts(np.stack(column.to_numpy())).astype(np.int32))) if len(column) else pd.Series([], dtype=object)

    ranked = lambda df: df.where(F.size("vector") == dims).dropDuplicates(["vec_id"]).withColumn("parts", likely_parts("vector"))
    dealt = ranked(rows).select("vec_id", "vector", F.col("parts")[0].alias("part")).checkpoint()
    sizes = {r.part: r["count"] for r in dealt.groupBy("part").count().collect()}  # one row per part
    asked = ranked(usable_vectors(queries)).checkpoint()

    # As many parts as learned, and more where they hold fewer than k others.
    held = F.array(*[F.lit(sizes.get(p, 0)) for p in range(parts)])
    upto = lambda i: F.aggregate(F.slice("parts", 1, i), F.lit(0), lambda s, p: s + F.get(held, p))
    probed = F.filter("parts", lambda p, i: (i < router.probes) | (upto(i) <= k))
    sent = asked.select("vec_id", "vector", F.explode(probed).alias("part")).checkpoint()
    questions = {r.part: r["count"] for r in sent.groupBy("part").count().collect()}  # one row per part
    # A part with more vectors or queries than the others is compared in more groups of work.
    groups_of = lambda counts, size: F.get(F.array(*[F.lit(max(1, -(-counts.get(p, 0) // size))) for p in range(parts)]), F.col("part"))
    blocks, shares = groups_of(sizes, BLOCK_ROWS), groups_of(questions, BLOCK_QUERIES)
    own = lambda of: F.pmod(F.xxhash64("vec_id"), of).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), of - 1))
    key = ["part", "block", "share"]
    candidates = dealt.withColumn("block", own(blocks)).withColumn("share", every(shares))
    sent = sent.withColumn("share", own(shares)).withColumn("block", every(blocks))
    found = candidates.groupBy(*key).cogroup(sent.groupBy(*key)).applyInPandas(_nearest(k), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
