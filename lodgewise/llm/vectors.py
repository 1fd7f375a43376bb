"""Near-duplicate vectors by Euclidean hashing.

Normalised vectors are projected on random directions and cut into slots of one
width.  Vectors that share the slots of all directions of a table are compared
exactly.  The number of directions follows the number of vectors, so buckets
stay small, and the number of tables follows from the wanted recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.llm.links import components
from lodgewise.llm.runs import whole_groups
from lodgewise.llm.stored import stored
from lodgewise.llm.topk import usable
from lodgewise.sources.tables import read_table

WIDTH = 2.5              # slot width; unit vectors are at most 2 apart
RECALL = 0.98            # chance to find a pair that is just similar enough
EXPECTED_IN_BUCKET = 512  # unrelated vectors that a bucket may hold on average
BLOCK = 1024             # vectors of one bucket that are compared in one go


def same_slot(distance: float, width: float = WIDTH) -> float:
    """Chance that two vectors at this distance fall into one slot of a random direction."""
    r = width / distance
    below = 0.5 * (1 + math.erf(-r / math.sqrt(2)))
    return 1 - 2 * below - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def plan_tables(vectors: int, cosine: float) -> tuple[int, int]:
    """Directions per table and number of tables for this many vectors."""
    near, far = same_slot(math.sqrt(2 - 2 * cosine)), same_slot(math.sqrt(2))
    directions = max(4, math.ceil(math.log(max(1, vectors / EXPECTED_IN_BUCKET)) / -math.log(far)))
    return directions, math.ceil(math.log(1 - RECALL) / math.log(1 - near ** directions))


def find_near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """Links between vectors with a cosine of at least ``cosine``.

    Returns per row its key, ``n_links`` (other rows linked with it),
    ``component_id`` (smallest key reachable by links, itself included) and
    ``kept`` (it is that key).  A vector that is missing, all zero, or holds
    missing or infinite components links with nothing.  Equal vectors are
    compared once and counted as often as they occur.
    """
    rows = vectors.select(F.col(key).alias("id"), F.transform(F.col(vector), lambda x: x.cast("double")).alias("v"))
    good = rows.where(usable(F.col("v")) & F.exists("v", lambda x: x != 0) & F.col("id").isNotNull())
    # -0.0 and 0.0 are one value; a class is named by the smallest key of its equal vectors
    equal = good.select("id", F.transform("v", lambda x: x + F.lit(0.0)).alias("v")).withColumn("hash", F.sha2(F.to_json("v"), 256))
    classes = stored(equal.groupBy("hash").agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.any_value("v").alias("v")),
                     "vector-classes")
    members = equal.select("id", "hash").join(classes.select("hash", "rep"), "hash").select("id", "rep")
    kind = np.float32 if vectors.schema[vector].dataType.simpleString() == "array<float>" else np.float64
    directions, tables = plan_tables(classes.count(), cosine)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, same in batch.groupby(batch["v"].map(len)):
                draw = np.random.default_rng(width)
                matrix = np.stack(same["v"].to_list())
                matrix /= np.abs(matrix).max(1, keepdims=True)
                matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
                slots = np.floor((matrix @ draw.standard_normal((width, tables * directions))
                                  + draw.uniform(0, WIDTH, tables * directions)) / WIDTH).astype(np.int64)
                mix = draw.integers(1, 1 << 62, directions) * 2 + 1
                keys = (slots.reshape(len(same), tables, directions) * mix).sum(2) + width
                raw = np.stack(same["v"].to_list()).astype(kind)
                yield pd.DataFrame({"rep": same["rep"], "copies": same["copies"], "v": [x.tobytes() for x in raw],
                                    "buckets": list(keys)})

    points = stored(classes.select("rep", "copies", "v").mapInPandas(
        hashed, "rep long, copies long, v binary, buckets array<long>"), "hashed-vectors")
    slots = points.select("rep", F.posexplode("buckets").alias("table", "bucket"))
    sizes = (slots.groupBy("table", "bucket").agg(F.count("*").alias("n")).where(F.col("n") > 1)
             .withColumn("parts", F.ceil(F.col("n") / BLOCK).cast("int")))
    # a large bucket is cut into parts, and every pair of parts is one group
    part = F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(
        F.least(p, F.col("part")).alias("low"), F.greatest(p, F.col("part")).alias("high")))
    dealt = (slots.join(sizes, ["table", "bucket"]).withColumn("part", part)
             .select("rep", "table", "bucket", "part", F.explode(others).alias("pair"))
             .join(points, "rep"))

    def compare(part: np.ndarray, matrix: np.ndarray, table: int, low: int, high: int,
                buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row pairs of one group that are similar and meet in no earlier table."""
        one, two = np.flatnonzero(part == low), np.flatnonzero(part == high)
        i, j = np.nonzero(matrix[one] @ matrix[two].T >= cosine)
        i, j = one[i], two[j]
        if low == high:
            i, j = i[i < j], j[i < j]
        fresh = ~(buckets[i, :table] == buckets[j, :table]).any(1)
        return i[fresh], j[fresh]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, cuts in whole_groups(batches, ["table", "bucket", "low", "high"]):
            table, low, high, part, rep, copies = (rows[c].to_numpy() for c in ("table", "low", "high", "part", "rep", "copies"))
            vs, keys = rows["v"].to_list(), rows["buckets"].to_list()
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                matrix = np.frombuffer(b"".join(vs[a:b]), kind).reshape(b - a, -1).astype(np.float64)
                matrix /= np.abs(matrix).max(1, keepdims=True)
                matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
                i, j = compare(part[a:b], matrix, table[a], low[a], high[a], np.stack(keys[a:b]))
                if not len(i):
                    continue
                mine, times = rep[a:b], copies[a:b]
                links = np.bincount(i, times[j], b - a) + np.bincount(j, times[i], b - a)
                nearest = np.arange(b - a)  # smallest row of the group reachable by its links
                while True:
                    before = nearest.copy()
                    np.minimum.at(nearest, i, nearest[j])
                    np.minimum.at(nearest, j, nearest[i])
                    if (nearest == before).all():
                        break
                linked = links > 0
                yield pd.DataFrame({"rep": mine[linked], "links": links[linked].astype(np.int64), "to": mine[nearest[linked]]})

    group = ["table", "bucket", "low", "high"]
    found = stored(dealt.select("table", "bucket", "pair.low", "pair.high", "part", "rep", "copies", "v", "buckets")
                   .repartition(*group).sortWithinPartitions(*group)
                   .mapInPandas(link, "rep long, links long, to long"), "vector-links")
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("rep").alias("a"), F.col("to").alias("b")))
    groups = (classes.select("rep", "copies").join(counts, "rep", "left")
              .join(joined.withColumnRenamed("node", "rep"), "rep", "left"))
    known = members.join(groups, "rep").select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                               F.coalesce("component", "rep").alias("component_id"))
    alone = rows.where(~(usable(F.col("v")) & F.exists("v", lambda x: x != 0) & F.col("id").isNotNull()) | F.col("v").isNull())
    result = known.unionByName(alone.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")))
    return result.select(F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links among all embeddings, whatever their labels."""
    return find_near_duplicates(read_table(spark, folder, "embeddings"))
