"""How much data loads and checks move and hold, by their plans; all rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from lodgewise.operators.quality import reference_findings, unique_findings
from lodgewise.operators.upsert import apply_to_stored
from lodgewise.schemas import BOOKINGS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_rows_are_shuffled_once_and_every_row_of_a_key_changes(spark):
    old, now = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    rows = spark.createDataFrame(
        [("b1", "confirmed", 1, old, "2025-01", 0), ("b1", "completed", 2, old, "2025-02", 0), ("b2", "confirmed", 1, old, "2025-01", 0)],
        "booking_id string, status string, revenue int, updated_at timestamp, check_in_month string, booking_bucket int")
    effects = spark.createDataFrame(
        [("b1", month, 0, ("completed", 2), "completed", "completed", 2, 2) for month in ("2025-01", "2025-02")],
        "booking_id string, check_in_month string, booking_bucket int, _final struct<status:string,revenue:int>, "
        "_min_s string, _max_s string, _min_r int, _max_r int")
    out = apply_to_stored(rows, effects, F.lit(now), ("check_in_month", "booking_bucket"))
    plan = _plan(out)
    assert plan.count("Exchange ") == 1 and "Join" not in plan
    assert sorted(tuple(r) for r in out.collect()) == [
        ("b1", "completed", 2, old, "2025-02", 0), ("b1", "completed", 2, now, "2025-01", 0), ("b2", "confirmed", 1, old, "2025-01", 0)]


def test_repeated_keys_are_counted_in_all_tasks(spark):
    keys = spark.range(20_000).select((F.col("id") % 19_999).cast("string").alias("booking_id"))
    found = unique_findings(keys, BOOKINGS)
    assert [(r.record_key, r.occurrences) for r in found.collect()] == [("0", 2)]
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_references_are_streamed_past_the_known_keys(spark):
    bookings = spark.range(1_000).select(F.col("id").alias("booking_id"), F.when(F.col("id") == 7, "lost").otherwise("c1").alias("customer_id"))
    customers = spark.createDataFrame([("c1",), ("c1",), (None,)], "customer_id string")
    found = reference_findings(bookings, "booking_id", "customer_id", customers, "customer_id")
    assert [tuple(r) for r in found.collect()] == [(7, "customer_id", "lost")]
    assert "ShuffledHashJoin" in _plan(found)
