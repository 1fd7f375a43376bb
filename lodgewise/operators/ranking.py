"""Global ``rank()`` over a descending measure without a single-partition window.

``rank() OVER (ORDER BY v DESC)`` with no partition clause sends every row to
one task.  Here the rank of a value is 1 plus the number of rows holding a
larger value (NULL counts as the largest), computed as:

1. one row per distinct value with its multiplicity (a partial aggregate, so a
   value held by a third of all rows costs one row here);
2. value ranges cut at approximate quantiles of the distinct values; each
   range is ranked on its own task with a running sum of multiplicities;
3. per-range totals (one row per range, a bounded list) give each range the
   number of rows in all higher ranges;
4. the ranked values are joined back to the rows on the value.

Equal values always fall in one range, so the result equals ``rank()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgewise.functions.columns import bucket_index
from lodgewise.session import pinned


def descending_rank(df: DataFrame, value: str, out: str, ranges: int | None = None) -> DataFrame:
    """Add ``out`` (bigint): 1 + number of rows with a larger ``value``; NULL ranks first."""
    spark = df.sparkSession
    if ranges is None:
        ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    df = pinned(df)  # read for the counts and again for the final join
    counts = pinned(df.groupBy(value).agg(F.count(F.lit(1)).alias("_mult")))

    bounds: list[float] = []
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        qs = (counts.where(F.col(value).isNotNull())
              .select(F.col(value).cast("double").alias("_v"))
              .approxQuantile("_v", probs, 0.001))
        bounds = sorted(set(qs))
    # Range index grows with the value; NULL gets the top range so it ranks first.
    as_double = F.col(value).cast("double")
    idx = bucket_index(as_double, bounds)
    top = len(bounds) + 1
    counts = counts.withColumn("_range", F.when(F.col(value).isNull(), F.lit(top)).otherwise(idx))

    totals = {r["_range"]: r["_rows"] for r in
              counts.groupBy("_range").agg(F.sum("_mult").alias("_rows")).collect()}
    offsets, running = [], 0
    for r in sorted(totals, reverse=True):
        offsets.append((int(r), int(running)))
        running += totals[r]
    offset_df = spark.createDataFrame(offsets, "_range int, _offset long")

    w = (Window.partitionBy("_range").orderBy(F.col(value).desc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (counts
              .withColumn("_ahead", F.coalesce(F.sum("_mult").over(w), F.lit(0)))
              .join(F.broadcast(offset_df), "_range")
              .select(F.col(value).alias("_rank_value"),
                      (F.col("_ahead") + F.col("_offset") + 1).cast("long").alias(out)))
    joined = df.join(ranked, df[value].eqNullSafe(ranked["_rank_value"]))
    return joined.drop("_rank_value")
