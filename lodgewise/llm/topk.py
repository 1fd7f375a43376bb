"""Exact top-k search by inner product with sorted lists and score bounds.

Every component of the vectors is a list sorted by value.  A query reads each
list from the end that scores best for it, and only in order.  What it has read
of a vector, plus the last values read where it has read nothing, bounds the
vector's score from above; the worst values in the lists bound it from below.
Reading stops when no vector outside can reach the k-th lower bound, and only
the vectors still possible get final scores.

Vectors are packed into blocks, and all queries of a block advance together, so
the sums of what was read are matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgewise.sources.tables import read_table

BLOCK = 4096              # vectors in a block
QUERY_BLOCK = 512
SCALE = 1024


def usable(vector: Column) -> Column:
    """True for vectors with components that are all finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
                      F.lit(False))


def possible_pairs(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Read the lists until the bounds settle which vectors can be among a query's ``k`` best; ``own`` pairs take no part.

    The bounds are compared after a quarter of the lists, after half, and then
    each time that half of the rest is read.
    """
    n = len(vectors)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)  # read from the top, from the bottom
    order = np.argsort(vectors, axis=0, kind="stable")
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.arange(n)[:, None], axis=0)
    lists = np.take_along_axis(vectors, order, axis=0)
    lowest, highest = lists[0], lists[-1]
    possible = ~own
    want = min(k, n)
    unread = n - n // 4
    while unread and possible.sum() > want * len(queries):
        depth = n - unread
        unread = n // 2 if unread > n // 2 else unread // 2
        if depth <= k:
            continue
        from_top, from_bottom = ranks >= n - depth, ranks < depth
        seen = up @ np.where(from_top, vectors, 0).T + down @ np.where(from_bottom, vectors, 0).T
        # what is unread scores no better than the last value read and no worse than the list's far end
        upper = seen + up @ np.where(from_top, 0, lists[n - depth]).T + down @ np.where(from_bottom, 0, lists[depth - 1]).T
        lower = seen + up @ np.where(from_top, 0, lowest).T + down @ np.where(from_bottom, 0, highest).T
        lower[own] = -np.inf
        bar = np.partition(lower, n - want, axis=1)[:, n - want]
        possible = (upper >= bar[:, None]) & ~own
    return possible


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector row, score) of the k best vectors of a block for each query.

    Components are whole numbers held as doubles, so every sum is exact.
    ``ids`` must ascend: equal scores go to the smaller id.
    """
    possible = possible_pairs(queries, vectors, query_ids[:, None] == ids[None, :], k)
    best, scores = [], []
    for query, mine in zip(queries, possible, strict=True):
        at = np.flatnonzero(mine)
        score = vectors[at] @ query
        first = np.argsort(-score, kind="stable")[:k]
        best.append(at[first])
        scores.append(score[first])
    rows = np.repeat(np.arange(len(queries)), list(map(len, best)))
    return rows, np.concatenate(best), np.concatenate(scores).astype(np.int64)


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows (id, v) packed where they lie into (ids, vectors, width) of at most ``size`` vectors each."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def block(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
            for _, same in rows.groupby(rows["v"].map(len)):
                same = same.sort_values("id")
                matrix = np.stack(same["v"].to_list()).astype(np.float64)
                yield pd.DataFrame({"ids": [same["id"].to_numpy(np.int64).tobytes()], "vectors": [matrix.tobytes()],
                                    "width": [matrix.shape[1]]})

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= size:
                rows = pd.concat(held)
                full = len(rows) // size * size
                for lo in range(0, full, size):
                    yield from block(rows[lo:lo + size])
                held = [rows[full:]]
        if held and sum(map(len, held)):
            yield from block(pd.concat(held))

    return rows.mapInPandas(pack, "ids binary, vectors binary, width int")


def top_k(queries: DataFrame, vectors: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner products for each query, other than itself.

    Components must be whole numbers below 2^20.  Returns query_id, rank (from
    1), the vector's key and the score; equal scores go to the smaller key.
    Vectors that are missing, or hold missing or infinite components, take no
    part; vectors of another length than the query are not compared with it.
    """
    def rows(of: DataFrame) -> DataFrame:
        return of.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))

    # every query block meets every vector block once: the work of a stated query set against all rows.
    # Vector blocks are spread over groups, and each group gets a copy of every query block.
    groups = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = (_blocks(rows(queries), QUERY_BLOCK).toDF("query_ids", "queries", "width")
             .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    spread = _blocks(rows(vectors), BLOCK).withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int"))
    # a stated number of partitions is not merged again, though these rows are few
    pairs = spread.repartition(groups, "width", "group").join(asked.repartition(groups, "width", "group"), ["width", "group"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                ids, query_ids = np.frombuffer(pair.ids, np.int64), np.frombuffer(pair.query_ids, np.int64)
                q, at, score = best_of_block(np.frombuffer(pair.queries).reshape(-1, pair.width), query_ids,
                                             np.frombuffer(pair.vectors).reshape(-1, pair.width), ids, k)
                yield pd.DataFrame({"query_id": query_ids[q], key: ids[at], "score": score})

    found = pairs.mapInPandas(search, f"query_id long, `{key}` long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", key, "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding among all others, by inner product in 1/1024 steps."""
    embeddings = read_table(spark, folder, "embeddings").where(usable(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("embedding"))
    return top_k(embeddings.where(F.col("vec_id") % 100 == 0), embeddings, 10)
