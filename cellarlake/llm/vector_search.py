"""Exact search for the vectors with the highest inner product.

Queries and candidates are cut into blocks of bounded size, and each pair of
blocks is searched by itself, with the candidates laid out dimension by
dimension. Scores grow by one block of dimensions at a time. What the
remaining dimensions can still add is at most the product of the norms there;
candidates whose best case falls below the worst case of the k best so far are
dropped, and the rest are packed together before the next step.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 16  # dimensions added to the scores in one step


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray,
                 ids: np.ndarray, k: int, step: int = DIMENSIONS) -> pd.DataFrame:
    """The ``k`` best candidates of each query in one block, whole-number
    vectors given as float64 (scores are exact below 2**53)."""
    parts = [slice(at, at + step) for at in range(0, vectors.shape[1], step)]
    columns = [np.ascontiguousarray(vectors[:, p].T) for p in parts]
    norms = np.stack([np.sqrt((c ** 2).sum(0)) for c in columns])
    found = []
    for query, own in zip(queries, query_ids):
        weights = np.array([np.sqrt((query[p] ** 2).sum()) for p in parts])
        alive = np.flatnonzero(ids != own)
        scores, rest = np.zeros(len(alive)), (weights @ norms)[alive]
        whole = len(alive) == len(ids)
        for at in np.argsort(-weights, kind="stable"):
            block = columns[at] if whole else columns[at][:, alive]
            scores += query[parts[at]] @ block
            rest -= weights[at] * norms[at][alive]
            if len(alive) > k:
                # Scores are whole numbers, so half a unit covers rounding.
                least = np.partition(scores - rest, -k)[-k] - 0.5
                keep = scores + rest >= least
                if not keep.all():
                    alive, scores, rest, whole = alive[keep], scores[keep], rest[keep], False
        best = np.lexsort((ids[alive], -scores))[:k]
        found.append(pd.DataFrame({"query_id": own, "vec_id": ids[alive[best]],
                                   "score": np.rint(scores[best]).astype(np.int64)}))
    return pd.concat(found, ignore_index=True)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
                    vec_id: str = "vec_id", embedding: str = "embedding",
                    query_rows: int = 1024, candidate_rows: int = 8192) -> DataFrame:
    """The ``k`` candidates with the highest score for every query row.

    Components x become floor(scale * x); the score is their inner product.
    Queries are the rows where ``is_query`` holds, candidates all rows with
    another id. Returns (query_id, rank from 1, vec_id, score), all candidates
    if there are fewer than ``k``, ties by smaller id. Rows without an id and
    vectors that are null, empty or hold null, NaN or infinite components take
    no part; vectors of different length do not meet. Of query rows that repeat
    an id the smallest vector counts; repeated candidates all do.
    """
    x = F.col(embedding)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    valid = vectors.where(F.col(vec_id).isNotNull() & (F.size(x) > 0) & ~bad)
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    rows = valid.select(F.col(vec_id).cast("bigint").alias("id"), whole.alias("x"),
                        F.size(x).alias("length"))
    queries = valid.where(is_query).select(F.col(vec_id).cast("bigint").alias("id"),
                                           whole.alias("x")).groupBy("id").agg(F.min("x").alias("x"))
    n_queries, n_rows = queries.count(), rows.count()
    q_blocks, c_blocks = -(-n_queries // query_rows) or 1, -(-n_rows // candidate_rows) or 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = queries.select("id", "x", F.size("x").alias("length"), block(q_blocks).alias("q"),
                           every(c_blocks).alias("c"))
    offered = rows.select("id", "x", "length", block(c_blocks).alias("c"),
                          every(q_blocks).alias("q"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search_block(np.stack(left["x"]), left["id"].to_numpy(), np.stack(right["x"]),
                            right["id"].to_numpy(), k)

    keys = ["length", "q", "c"]
    found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInPandas(
        search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
