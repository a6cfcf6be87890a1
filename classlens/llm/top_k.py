"""Exact top-k inner-product search by tiled matrix products.

Queries are dealt into blocks and candidates into shards, both of bounded size. Every (block,
shard) tile is one matrix product followed by a partial selection, and the tiles' lists are merged
in a tree, so no task holds more than one tile or ``FAN_IN`` short lists of one query.

Odd input: vectors that are null, empty or hold a null or non-finite component take no part.
Vectors of different lengths never meet. Rows that repeat an id count once (the vector with the
least bytes) and are no candidates for a query of that id. Ties go to the smaller id. An empty
table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CANDIDATES_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 8_192
ROWS_AT_ONCE = 256
FAN_IN = 64


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, non_zero: bool = False) -> DataFrame:
    """``id`` and ``v`` (array<double>) of the rows whose vector can be compared."""
    v = F.col("v")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    out = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    out = out.where(F.col("id").isNotNull() & v.isNotNull() & (F.size(v) > 0) & ~bad)
    return out.where(F.exists(v, lambda x: x != 0)) if non_zero else out


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order, each once, and their vectors as rows."""
    ids = table["id"].to_numpy()
    values = table["v"].combine_chunks()
    values = values.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) < len(ids):
        order = np.array(sorted(range(len(ids)), key=lambda i: (ids[i], values[i].tobytes())))
        order = order[np.r_[True, np.diff(ids[order]) != 0]]
    return ids[order], values[order]


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's k highest scores; -inf never counts. Ids ascend, so that of
    equal scores the earlier column wins."""
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, [scores.shape[1] - k]]
        rows, cols = np.nonzero((scores >= least) & (scores > -np.inf))
    else:
        rows, cols = np.nonzero(scores > -np.inf)
    order = np.lexsort((cols, -scores[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], cols[place < k]


def tile_search(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k best candidates of one shard for each query of one block, by exact inner product."""
    q_ids, q = matrix(queries)
    c_ids, c = matrix(candidates)
    found = []
    for at in range(0, len(q_ids), ROWS_AT_ONCE):
        some = slice(at, at + ROWS_AT_ONCE)
        scores = q[some] @ c.T
        scores[q_ids[some, None] == c_ids[None, :]] = -np.inf
        rows, cols = best_of(scores, c_ids, k)
        found.append((q_ids[some][rows], c_ids[cols], scores[rows, cols]))
    q_out, c_out, s_out = (np.concatenate(x) for x in zip(*found))
    return pa.table({"query_id": q_out, "vec_id": c_out, "score": s_out})


def merge_lists(found: DataFrame, shards: int, k: int) -> DataFrame:
    """Each query's k best of all shards' lists: ``query_id, rank, vec_id, score``.

    Lists of up to FAN_IN neighbouring shards are merged at a time until one list is left.
    """
    entry = F.struct((-F.col("score")).alias("minus"), "vec_id")
    lists = found.groupBy("query_id", "shard").agg(F.slice(F.sort_array(F.collect_list(entry)), 1, k).alias("best"))
    while True:
        shards = -(-shards // FAN_IN)
        lists = (
            lists.groupBy("query_id", F.floor(F.col("shard") / FAN_IN).alias("shard"))
            .agg(F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
        )
        if shards == 1:
            break
    return lists.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.vec_id"), (-F.col("hit.minus")).alias("score")
    )


def search_tiles(
    vectors: DataFrame, is_query: Column, k: int, search: Callable[[pa.Table, pa.Table, int], pa.Table]
) -> DataFrame:
    """Run ``search`` on every (query block, candidate shard) tile of ``id, v`` rows and merge."""
    total, asked = vectors.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    shards, blocks = max(1, -(-total // CANDIDATES_PER_SHARD)), max(1, -(-asked // QUERIES_PER_BLOCK))
    keyed = vectors.withColumn("dim", F.size("v"))
    place = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = keyed.withColumn("shard", place).withColumn("block", every(blocks))
    queries = keyed.where(is_query).withColumn("block", block).withColumn("shard", every(shards))

    def tile(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            out = pa.table({"query_id": np.array([], int), "vec_id": np.array([], int), "score": np.array([], float)})
        else:
            out = search(left, right, k)
        return out.append_column("shard", pa.array(np.full(out.num_rows, key[1].as_py(), np.int32)))

    keys = ("block", "shard", "dim")
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(
        tile, "query_id long, vec_id long, score double, shard int"
    )
    return merge_lists(found, shards, k)


def top_k_inner_product(df: DataFrame, is_query: Column, k: int, id_col: str, vector_col: str) -> DataFrame:
    """Each query row's k highest inner products with the other rows; ``is_query`` tests ``id``."""
    return search_tiles(usable_vectors(df, id_col, vector_col), is_query, k, tile_search)


def nearest_by_integer_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest integer scores of every fiftieth vector, components scaled to floor(256 x).

    The products are whole numbers, exact in double precision up to 2^53.
    """
    df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    usable = usable_vectors(df, "vec_id", "embedding")
    scaled = usable.select("id", F.transform("v", lambda x: F.floor(x * 256).cast("double")).alias("v"))
    out = search_tiles(scaled, F.col("id") % 50 == 0, 5, tile_search)
    return out.withColumn("score", F.col("score").cast("long"))
