"""Approximate nearest neighbours by multi-index hashing.

A rotation learned on a bounded sample turns vectors into binary codes (signs of the rotated
components). Each shard of the index splits its codes into substrings and keeps, for every
substring, the rows sorted by its value. Two codes within Hamming radius r agree in some of the m
substrings up to floor(r / m) bits, so probing those values retrieves every code within the
radius; the retrieved rows are ranked by their exact inner products.

Every usable row is indexed. Odd input is treated as in ``top_k``; zero vectors take no part.
If a shard holds fewer than k codes within the radius of a query, all its rows are ranked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.llm.top_k import best_of, matrix, search_tiles, usable_vectors

SAMPLE_ROWS = 4_096
SUBSTRING_BITS = 8
ROTATION_STEPS = 30
#: Share of the sample's true neighbours that the radius must cover.
COVER = 0.97


def learn_rotation(x: np.ndarray, steps: int = ROTATION_STEPS) -> np.ndarray:
    """Principal axes of x, turned step by step to lie close to the corners of a cube."""
    _, _, axes = np.linalg.svd(x, full_matrices=False)
    projected = x @ axes.T
    turn, _ = np.linalg.qr(np.random.default_rng(7).normal(size=(projected.shape[1],) * 2))
    for _ in range(steps):
        u, _, v = np.linalg.svd(np.sign(projected @ turn).T @ projected)
        turn = (u @ v).T
    return axes.T @ turn


def codes(x: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """One byte per substring of SUBSTRING_BITS bits."""
    return np.packbits(x @ rotation > 0, axis=1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a[:, None, :] ^ b[None, :, :]).sum(axis=2, dtype=np.int32)


def learn_radius(x: np.ndarray, rotation: np.ndarray, k: int) -> int:
    """The Hamming radius that covers the share COVER of true neighbours within the sample."""
    some = x[:256]
    scores = some @ x.T
    scores[np.arange(len(some)), np.arange(len(some))] = -np.inf
    rows, cols = best_of(scores, np.arange(len(x)), k)
    code = codes(x, rotation)
    apart = np.bitwise_count(code[rows] ^ code[cols]).sum(axis=1)
    return int(np.quantile(apart, COVER, method="higher")) if len(apart) else 0


def probe(query_codes: np.ndarray, shard_codes: np.ndarray, radius: int) -> np.ndarray:
    """Which rows of the shard lie within the radius of each query.

    For each substring, the rows listed under all values close enough to the query's are marked.
    """
    m = shard_codes.shape[1]
    values = np.arange(256, dtype=np.uint8)
    close = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius // m
    marked = np.zeros((len(query_codes), len(shard_codes)), bool)
    for j in range(m):
        order = np.argsort(shard_codes[:, j], kind="stable")
        ends = np.searchsorted(shard_codes[order, j], np.arange(257))
        for value in np.unique(query_codes[:, j]):
            rows = np.concatenate([order[ends[v] : ends[v + 1]] for v in np.flatnonzero(close[value])])
            marked[np.ix_(np.flatnonzero(query_codes[:, j] == value), rows)] = True
    return marked


def hashed_neighbours(df: DataFrame, is_query: Column, k: int, id_col: str, vector_col: str) -> DataFrame:
    """Each query row's k nearest found by inner product; ``is_query`` tests ``id``."""
    vectors = usable_vectors(df, id_col, vector_col, non_zero=True)
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect()
    models = {}
    for dim in {len(r.v) for r in sample}:
        x = np.array([r.v for r in sample if len(r.v) == dim])
        if len(x) > 2 * dim:
            rotation = learn_rotation(x)
            models[dim] = rotation, learn_radius(x, rotation, k)
    sent = df.sparkSession.sparkContext.broadcast(models)

    def search(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
        q_ids, q = matrix(queries)
        c_ids, c = matrix(candidates)
        rotation, radius = sent.value.get(q.shape[1], (None, 0))
        shard = codes(c, rotation) if rotation is not None else None
        found = []
        for at in range(0, len(q_ids), 128):
            some = slice(at, at + 128)
            near = np.ones((len(q_ids[some]), len(c_ids)), bool)
            if shard is not None:
                code = codes(q[some], rotation)
                near = probe(code, shard, radius)
                rows, cols = np.nonzero(near)
                near[rows, cols] = np.bitwise_count(code[rows] ^ shard[cols]).sum(axis=1) <= radius
                near[near.sum(axis=1) <= k] = True
            near &= q_ids[some, None] != c_ids[None, :]
            scores = np.full(near.shape, -np.inf)
            for i, row in enumerate(near):
                scores[i, row] = c[row] @ q[at + i]
            rows, cols = best_of(scores, c_ids, k)
            found.append((q_ids[some][rows], c_ids[cols], scores[rows, cols]))
        q_out, c_out, s_out = (np.concatenate(x) for x in zip(*found))
        return pa.table({"query_id": q_out, "vec_id": c_out, "score": s_out})

    return search_tiles(vectors, is_query, k, search)


def nearest_by_hashing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest found of every twentieth vector."""
    df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return hashed_neighbours(df, F.col("id") % 20 == 0, 20, "vec_id", "embedding")
