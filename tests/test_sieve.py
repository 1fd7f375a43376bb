"""Rows are told apart by their keys before they are moved; all rows are made up for the tests."""

from pyspark.sql import functions as F

from lodgewise.operators.sieve import with_possible_match


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_match_is_lost_and_no_row_moves(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id").cast("string")).alias("k"), "id")
    keys = rows.where("id % 7 = 0").select("k")
    found = with_possible_match(rows, keys, "k")
    assert "hashpartitioning(k" not in _plan(found) and "BroadcastHashJoin" in _plan(found)
    got = {r.id for r in found.where("_possible").collect()}
    assert found.count() == 20_000 and got >= set(range(7, 20_000, 7)) and 0 not in got and len(got) < 3_000
