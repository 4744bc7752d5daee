"""Exact top-k cosine neighbours of sparse vectors, computed block against block.

Exact nearest neighbours need every pair's similarity, but never every pair as a
row.  Items are hashed into ``B`` blocks; each (left block, right block) pair is
one ``applyInPandas`` group that multiplies the two blocks' dense matrices with
numpy and keeps only each left item's top k.  Each item is copied to ``B``
groups on either side, so the shuffled volume is ``2 * B * rows`` and the
candidates ``B * k`` per item; a final ``row_number`` keeps the overall top k.
``B`` grows with the number of items, so a group holds about ``block_size`` items
whatever the scale.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Similarities equal to this many decimals count as ties (then the smaller id wins).
SIMILARITY_DECIMALS = 12

CANDIDATE_SCHEMA = "item long, neighbor long, similarity double"


def _top_k_block(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        left = pdf[pdf["_side"] == 0]
        right = pdf[pdf["_side"] == 1]
        if left.empty or right.empty:
            return pd.DataFrame({"item": [], "neighbor": [], "similarity": []})
        lm = left.pivot_table(index="item", columns="dim", values="weight", aggfunc="sum", fill_value=0.0)
        rm = right.pivot_table(index="item", columns="dim", values="weight", aggfunc="sum", fill_value=0.0)
        dims = lm.columns.union(rm.columns)
        lm = lm.reindex(columns=dims, fill_value=0.0)
        rm = rm.reindex(columns=dims, fill_value=0.0)
        lv, rv = lm.to_numpy(dtype=float), rm.to_numpy(dtype=float)
        ln, rn = np.sqrt((lv * lv).sum(axis=1)), np.sqrt((rv * rv).sum(axis=1))
        sim = np.round((lv @ rv.T) / np.outer(ln, rn), SIMILARITY_DECIMALS)
        lid, rid = lm.index.to_numpy(), rm.index.to_numpy()
        out_item, out_nb, out_sim = [], [], []
        for i, item in enumerate(lid):
            mask = rid != item
            cand_ids, cand_sim = rid[mask], sim[i, mask]
            order = np.lexsort((cand_ids, -cand_sim))[:k]
            out_item.extend([item] * len(order))
            out_nb.extend(cand_ids[order].tolist())
            out_sim.extend(cand_sim[order].tolist())
        return pd.DataFrame({"item": out_item, "neighbor": out_nb, "similarity": out_sim})

    return run


def top_k_cosine(vectors: DataFrame, k: int = 5, block_size: int = 2000) -> DataFrame:
    """Top-``k`` most cosine-similar other items per item, ties to the smaller neighbour id.

    ``vectors`` holds sparse entries (item long, dim string, weight double);
    items whose vector is all zero must be removed by the caller.  Returns
    (item, neighbor, similarity, rank) with rank 1..k.
    """
    n_items = vectors.select("item").distinct().count()
    blocks = max(1, math.ceil(n_items / block_size))
    v = vectors.withColumn("_block", F.pmod(F.xxhash64("item"), F.lit(blocks)))
    all_blocks = F.sequence(F.lit(0), F.lit(blocks - 1))
    left = v.select("item", "dim", "weight", F.col("_block").alias("_lb"), F.explode(all_blocks).alias("_rb"), F.lit(0).alias("_side"))
    right = v.select("item", "dim", "weight", F.explode(all_blocks).alias("_lb"), F.col("_block").alias("_rb"), F.lit(1).alias("_side"))
    candidates = left.unionByName(right).groupBy("_lb", "_rb").applyInPandas(_top_k_block(k), CANDIDATE_SCHEMA)
    w = Window.partitionBy("item").orderBy(F.col("similarity").desc(), F.col("neighbor").asc())
    return (
        candidates.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("item", "neighbor", "similarity", "rank")
    )


def _top_k_shared_block(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        sides = [pdf[pdf["_side"] == side] for side in (0, 1)]
        (left, left_ids), (right, right_ids) = (pd.factorize(side["item"], sort=True) for side in sides)
        shared = np.zeros((len(left_ids), len(right_ids)))
        rows, columns = (pd.Series(np.arange(len(side))).groupby(side["dim"].to_numpy()).indices for side in sides)
        weights = [side["weight"].to_numpy(float) for side in sides]
        for dim in rows.keys() & columns.keys():
            i, j = rows[dim], columns[dim]
            shared[np.ix_(left[i], right[j])] += np.minimum.outer(weights[0][i], weights[1][j])
        found = []
        for i, item in enumerate(left_ids):
            best = np.lexsort((right_ids, -shared[i]))[:k]
            found += [(item, right_ids[j], shared[i, j]) for j in best if shared[i, j] > 0]
        return pd.DataFrame(found, columns=["item", "neighbor", "similarity"])

    return run


def top_k_shared_weight(items: DataFrame, others: DataFrame, k: int = 5, block_size: int = 2000) -> DataFrame:
    """For every item the ``k`` others that share most weight with it: the smaller of both weights, summed over all dimensions.

    Both sides hold sparse entries (item long, dim string, weight), each item and dimension once.  Ties go to the
    smaller neighbour id, and pairs without anything in common don't appear.  As in ``top_k_cosine``, blocks meet
    blocks, and only each item's top ``k`` leave a block.
    """
    n_items, n_others = (max(1, math.ceil(df.select("item").distinct().count() / block_size)) for df in (items, others))
    block = F.xxhash64("item")
    left = items.select("item", "dim", "weight", F.pmod(block, F.lit(n_items)).alias("_lb"), F.explode(F.sequence(F.lit(0), F.lit(n_others - 1))).alias("_rb"), F.lit(0).alias("_side"))
    right = others.select("item", "dim", "weight", F.explode(F.sequence(F.lit(0), F.lit(n_items - 1))).alias("_lb"), F.pmod(block, F.lit(n_others)).alias("_rb"), F.lit(1).alias("_side"))
    candidates = left.union(right.select(*left.columns)).groupBy("_lb", "_rb").applyInPandas(_top_k_shared_block(k), CANDIDATE_SCHEMA)
    w = Window.partitionBy("item").orderBy(F.col("similarity").desc(), F.col("neighbor").asc())
    return candidates.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)
