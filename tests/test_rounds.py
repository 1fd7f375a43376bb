"""Judging batches again moves none of their rows; all rows are made up for the tests."""

import datetime as dt

import seed

from lodgewise.operators.changes import BatchJudge, with_batch_order


def test_a_round_of_judging_moves_no_staged_rows(spark):
    rows = [(f"B{i:03d}", "P001", "C001", "03-10", "05-01", 6, "confirmed", 100) for i in range(1, 30)]
    staged = with_batch_order(seed.batch(spark, "b1", dt.datetime(2024, 4, 3), rows), "sent_at")
    judge = BatchJudge(staged, seed.bookings(spark), seed.lodgings(spark), seed.customers(spark))
    judge.variants.count()
    plan = judge.judged_variants(None)._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    assert "InMemoryTableScan" in plan and "Exchange hashpartitioning(booking_id" not in plan.split("Join")[0]
    judge.release()
