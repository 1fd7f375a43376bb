"""The change-feed health report: the chunked running minimum and the exact re-send check."""

import datetime as dt
import random
from decimal import Decimal

from lodgewise.operators.ordering import min_of_later
from lodgewise.plans import feeds


def test_min_of_later_matches_brute_force(spark):
    rng = random.Random(11)
    keys = sorted({f"k{rng.randrange(10_000):05d}" for _ in range(300)})
    rows = [(k, rng.choice([None, rng.randrange(-50, 50)])) for k in keys]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r.k: r.later for r in min_of_later(df, "k", "v", "later", ranges=7).collect()}
    for i, (k, _) in enumerate(rows):
        after = [v for _, v in rows[i + 1:] if v is not None]
        assert got[k] == (min(after) if after else None), k


def test_resent_needs_the_same_rows_repeats_included(spark):
    # made-up change batches for the test
    t0 = dt.datetime(2025, 10, 1, 9)
    one = ("X1", "P1", "C1", dt.date(2025, 9, 1), dt.date(2025, 10, 5), dt.date(2025, 10, 7), "confirmed", None)
    two = ("X2", "P1", None, dt.date(2025, 9, 2), dt.date(2025, 10, 6), dt.date(2025, 10, 8), "completed",
           Decimal("10.00"))
    moved = ("X2", None, "P1") + two[3:]          # the same text one column over, next to a NULL
    batches = {
        ("A-01", t0): [one, two],
        ("A-02", t0 + dt.timedelta(hours=5)): [two, one],        # same rows, other order: re-sent
        ("A-03", t0 + dt.timedelta(hours=6)): [one, two, one],   # one row repeated: not a re-send
        ("A-04", t0 + dt.timedelta(hours=7)): [one, moved],      # a value moved: not a re-send
        ("A-05", t0 + dt.timedelta(hours=1)): [two],             # higher id, sent before A-02..A-04
    }
    rows = [(b, sent, *r) for (b, sent), rs in batches.items() for r in rs]
    updates = spark.createDataFrame(
        rows, "batch_id string, sent_at timestamp, booking_id string, property_id string, customer_id string, "
              "booking_date date, check_in_date date, check_out_date date, status string, revenue decimal(12,2)")
    report = feeds.late_batches(updates).collect()
    assert len(report) == 1
    day = report[0]
    assert (day.batches, day.rows) == (5, 2 + 2 + 3 + 2 + 1)
    assert (day.resent_batches, day.resent_rows) == (1, 2)
    # A-01 is not late: A-05 was sent after it.  A-02, A-03 and A-04 were sent after A-05.
    assert (day.late_batches, day.late_rows) == (3, 2 + 3 + 2)


def test_min_of_later_with_one_range_and_no_values(spark):
    df = spark.createDataFrame([("a", None), ("b", None), ("c", 5)], "k string, v long")
    got = {r.k: r.later for r in min_of_later(df, "k", "v", "later", ranges=1).collect()}
    assert got == {"a": 5, "b": 5, "c": None}
    empty = spark.createDataFrame([("a", None), ("b", None)], "k string, v long")
    assert {r.later for r in min_of_later(empty, "k", "v", "later", ranges=4).collect()} == {None}
