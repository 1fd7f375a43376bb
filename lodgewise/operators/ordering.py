"""Running minimum over the rows that follow, without a single-partition window.

``min(v) OVER (ORDER BY k ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)``
with no partition clause sends every row to one task.  Here the order key is
cut into ranges:

1. a range repartition on the key samples its distribution; the lowest key of
   each resulting partition becomes a fixed cut point (a bounded list, one per
   partition), so later evaluations assign every row the same range;
2. each range takes the minimum of all later ranges from a list of per-range
   minimums (one row per range, combined on the driver);
3. within a range, a window over that range's rows adds the minimum of the
   later rows of the same range.

The order key must be unique (one row per key), as it is for per-batch rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgewise.functions.columns import bucket_index
from lodgewise.session import pinned


def min_of_later(df: DataFrame, key: str, value: str, out: str, ranges: int | None = None) -> DataFrame:
    """Add ``out``: the least ``value`` over rows with a greater ``key`` (NULL for the last row)."""
    spark = df.sparkSession
    if ranges is None:
        ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    firsts = (df.select(key).repartitionByRange(ranges, key)
              .groupBy(F.spark_partition_id().alias("_p")).agg(F.min(key).alias("_first"))
              .collect())
    cuts = sorted(r["_first"] for r in firsts if r["_first"] is not None)
    ranged = df.withColumn("_range", bucket_index(F.col(key), cuts[1:]))

    minimums = {r["_range"]: r["_min"] for r in
                ranged.groupBy("_range").agg(F.min(value).alias("_min")).collect()}
    later, running = [], None
    for r in sorted(minimums, reverse=True):
        later.append((int(r), running))
        m = minimums[r]
        if m is not None:
            running = m if running is None else min(running, m)
    value_type = df.schema[value].dataType.simpleString()
    later_df = spark.createDataFrame(later, f"_range int, _later {value_type}")

    w = Window.partitionBy("_range").orderBy(F.col(key).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_within", F.min(value).over(w))
            .join(F.broadcast(later_df), "_range")
            .withColumn(out, F.least("_within", "_later"))
            .drop("_range", "_within", "_later"))


def sum_of_earlier(df: DataFrame, value: str, out: str, *keys: str) -> DataFrame:
    """Add ``out``: the sum of the whole number ``value`` over all rows before this one in order of ``keys`` (0 for the first).

    Rows are dealt to tasks by ranges of the keys; only one total per range
    reaches the driver.  The keys must be unique.
    """
    ranged = pinned(df.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()))
    before, starts = 0, []
    for r in sorted(ranged.groupBy("_range").agg(F.sum(value).alias("total")).collect()):
        starts.append((r["_range"], before))
        before += r["total"]
    within = Window.partitionBy("_range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(df.sparkSession.createDataFrame(starts, "_range int, _start long")), "_range")
            .withColumn(out, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0))).drop("_range", "_start"))
