"""Sums over all points that are smaller in two orders at once, without one task seeing all points.

"How many rows of earlier batches hold at most this value?" asks for a sum over
two orders.  A window can follow only one of them.  Here the points are cut into
ranges of the second order and the ranges into blocks of the first, and each sum
is put together from three parts: points of the same range, points of lower
ranges in the same block, and lower ranges of earlier blocks.  Each part is small
enough for one task, whatever the number of points.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgewise.session import pinned


def smaller_in_both(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per point, the sum of ``n`` over points of smaller ``x`` and smaller ``y``, and over those of smaller ``x`` and at most that ``y``.

    A smaller x has a 0 where the larger has a 1, after equal higher bits.  So
    for each bit, points are put in order of y among those that agree in the
    higher bits, and running sums of the 0 side are read on the 1 side.
    """
    x, y = (np.unique(v, return_inverse=True)[1].astype(np.int64) for v in (x, y))
    width = int(y.max()) + 1
    below, upto = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
    for bit in range(int(x.max()).bit_length()):
        place = (x >> (bit + 1)) * width + y
        order = np.argsort(place, kind="stable")
        place, upper = place[order], (x[order] >> bit) & 1 == 1
        running = np.concatenate([[0], np.cumsum(np.where(upper, 0, n[order]))])
        asked, at = order[upper], place[upper]
        start = running[np.searchsorted(place, at // width * width)]
        below[asked] += running[np.searchsorted(place, at)] - start
        upto[asked] += running[np.searchsorted(place, at, side="right")] - start
    return below, upto


def _within(points: DataFrame, groups: list[str], x: str, y: str) -> DataFrame:
    """Add ``below`` and ``upto`` of :func:`smaller_in_both`, looking only at points of the same group."""
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        below, upto = smaller_in_both(*(rows[c].to_numpy() for c in (x, y, "n")))
        return rows.assign(below=below, upto=upto)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.schema.fields)
    return points.groupBy(*groups).applyInPandas(add, f"{schema}, below bigint, upto bigint")


def sums_of_earlier(points: DataFrame, group: str, x: str, *values: str) -> DataFrame:
    """``points`` with two sums of their column ``n`` over points of the same group and smaller ``x``:
    ``below`` over those with smaller ``values``, and ``upto`` over those with at most equal ones.

    ``x`` is a whole number; ``values`` are compared in turn, missing ones first.
    ``points`` holds one row per group, x and values.
    """
    ranged = pinned(points.repartitionByRange(group, *(F.col(v).asc_nulls_first() for v in values))
                    .withColumn("range", F.spark_partition_id()))
    by_value = Window.partitionBy(group, "range").orderBy(*(F.col(v).asc_nulls_first() for v in values))
    ranked = ranged.withColumn("rank", F.dense_rank().over(by_value))
    near = _within(ranked.select(group, "range", x, "rank", "n"), [group, "range"], x, "rank")

    coarse = pinned(ranged.groupBy(group, x, "range").agg(F.sum("n").alias("n")).repartitionByRange(x)
                    .withColumn("block", F.spark_partition_id()))
    same_block = _within(coarse, [group, "block"], x, "range").select(group, x, "range", "block", F.col("below").alias("in_block"))
    # one row per block and range, as many as the square of the number of shuffle partitions
    earlier_blocks = _within(coarse.groupBy(group, "block", "range").agg(F.sum("n").alias("n")), [group], "block", "range"
                             ).select(group, "block", "range", F.col("below").alias("in_earlier"))
    lower = same_block.join(earlier_blocks, [group, "block", "range"]).select(
        group, x, "range", (F.col("in_block") + F.col("in_earlier")).alias("lower"))
    return (ranked.drop("n").join(near, [group, "range", x, "rank"]).join(lower, [group, x, "range"])
            .select(*points.columns, (F.col("below") + F.col("lower")).alias("below"), (F.col("upto") + F.col("lower")).alias("upto")))
