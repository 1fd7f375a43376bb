"""The two-level prefix scan of the load equals a plain window over each key."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from lodgewise.operators.changes import ORDER, prefix_state, with_order_chunks


def test_prefix_state_matches_single_window(spark):
    rng = random.Random(7)
    rows = []
    for b in range(60):
        sent = dt.datetime(2025, 1, 1) + dt.timedelta(hours=b // 2)   # pairs of batches share a time
        applied = rng.random() < 0.6
        # an applied batch stages one value per key, so keys are distinct within a batch
        for key in ["HOT"] + sorted({f"K{rng.randrange(5)}" for _ in range(2)}):
            status = rng.choice(["completed", "cancelled", None])
            revenue = rng.choice([Decimal("10.00"), Decimal("20.00"), None])
            rows.append((f"b{b:03d}", sent, key, status, revenue, applied))
    df = spark.createDataFrame(rows, "batch_id string, sent_at timestamp, booking_id string, status string, "
                                     "revenue decimal(12,2), _applied boolean")
    df = df.withColumn(ORDER, F.struct("sent_at", "batch_id")).withColumn(
        "_eff", F.when(F.col("_applied") & F.col("status").isNotNull() & F.col("revenue").isNotNull(),
                       F.struct("status", "revenue")))
    chunked = with_order_chunks(df, chunks=6)
    assert chunked.select("_chunk").distinct().count() > 3

    w = Window.partitionBy("booking_id").orderBy(ORDER).rowsBetween(Window.unboundedPreceding, -1)
    want = df.select(
        "batch_id", "booking_id", "status", "revenue",
        F.last("_eff", ignorenulls=True).over(w).alias("_prev"),
        F.min("_eff.status").over(w).alias("_min_s"), F.max("_eff.status").over(w).alias("_max_s"),
        F.min("_eff.revenue").over(w).alias("_min_r"), F.max("_eff.revenue").over(w).alias("_max_r"),
        F.coalesce(F.bool_or("_applied").over(w), F.lit(False)).alias("_applied_before"))
    cols = want.columns
    got = prefix_state(chunked).select(*cols)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
