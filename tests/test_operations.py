"""Repairs, daily loads, booking pace and drift of the change feed against plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
import seed
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import bruteforce
from lodgewise import jobs
from lodgewise.operators.changes import with_batch_order
from lodgewise.operators.dominance import smaller_in_both
from lodgewise.plans import feeds, history, loads
from lodgewise.schemas import BATCH_DDL, BOOKINGS
from lodgewise.session import new_work_dir
from lodgewise.sources.tables import read_table

ALLOWED = {"confirmed", "cancelled", "completed"}


@pytest.fixture(params=["odd", "sf0001"])
def folder(request):
    return request.getfixturevalue(request.param)


def _rows(spark, folder, name):
    return [r.asDict() for r in read_table(spark, folder, name).collect()]


def _ascending(*values):
    """A sort key with missing values first."""
    return tuple((v is not None, v) for v in values)


def _repair(rows, properties, customers):
    kept, invalid = {}, Counter()
    for r in rows:
        r = dict(r)
        for c in ("booking_id", "property_id", "customer_id", "status"):
            r[c] = r[c] and r[c].strip(" ")
        status = r["status"] and r["status"].lower()
        r["status"] = "cancelled" if status == "canceled" else status
        if (any(r[c] is None for c in bruteforce.COLS) or r["status"] not in ALLOWED or r["revenue"] < 0
                or r["check_out_date"] <= r["check_in_date"] or any(len(r[c]) > 20 for c in ("booking_id", "property_id", "customer_id"))
                or r["property_id"] not in properties or r["customer_id"] not in customers):
            invalid[tuple(r.values())] += 1
            continue
        rank = _ascending(r["updated_at"], r["created_at"], r["status"], r["revenue"], *r.values())
        kept[r["booking_id"]] = max(kept.get(r["booking_id"], ((),)), (rank, tuple(r.values())))
    return {v for _, v in kept.values()}, invalid


def test_repair_keeps_one_valid_row_per_booking(spark, folder):
    lodgings, customers = (read_table(spark, folder, n) for n in ("lodgings", "customers"))
    want, invalid = _repair(_rows(spark, folder, "bookings"), {r.property_id for r in lodgings.collect()}, {r.customer_id for r in customers.collect()})
    store = jobs._new_store(spark, folder, "repair-test")
    got = loads.repair_bookings(store, lodgings, customers).drop("check_in_month").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want and invalid
    held = store.read_invalid()
    assert Counter(map(tuple, held.select(*BOOKINGS.column_names).collect())) == invalid
    assert held.where(F.size("reasons") == 0).isEmpty()
    again = loads.repair_bookings(store, lodgings, customers).drop("check_in_month").collect()
    assert set(map(tuple, again)) == want and store.read_invalid().count() == invalid.total()


def test_a_stopped_repair_is_finished_by_the_next_load_and_empties_months(spark):
    store = loads.BookingStore(spark, new_work_dir(spark, "repair-stop"))
    # made-up fault: both stays of May lose their guest
    may = F.when(F.month("check_in_date") == 5, "C999").otherwise(F.col("customer_id"))
    loads.write_bookings_table(seed.bookings(spark).withColumn("customer_id", may), store.bookings)
    before = store.read_month_totals().count()
    parts = seed.lodgings(spark), seed.customers(spark)
    loads.repair_bookings(store, *parts, stop_before_publish=True)
    assert store.read_bookings().count() == 14
    batch = with_batch_order(seed.batch(spark, "b1", dt.datetime(2024, 4, 3), seed.SAMPLE_BATCH[3:]), "sent_at")
    loads.load_batches(store, batch, *parts)
    assert sorted(r.booking_id for r in store.read_bookings().collect()) == [
        f"B{i:03d}" for i in (*range(1, 9), *range(11, 15), 16)]
    assert sorted(r.booking_id for r in store.read_invalid().collect()) == ["B009", "B010"]
    assert store.read_month_totals().where("check_in_month = '2024-05'").isEmpty() and before


def _python_files(spark, folder):
    """Files in order of landing as (time, name, rows), or None for rows that don't parse, from the typed lines."""
    landed = {}
    for r in _rows(spark, folder, "landed_lines"):
        landed[r["file_name"]] = min(landed.get(r["file_name"], r["landed_at"]), r["landed_at"])
    lines = defaultdict(list)
    for r in jobs.cast_booking_rows(spark, folder).collect():
        lines[r.file_name].append(r)
    return [(at, name, None if any(r.cast_errors for r in lines[name]) else [{c: r[c] for c in bruteforce.COLS} for r in lines[name]])
            for name, at in landed.items()]


def test_daily_loads_equal_loading_one_by_one(spark, folder):
    properties = {r["property_id"] for r in _rows(spark, folder, "lodgings")}
    customers = {r["customer_id"] for r in _rows(spark, folder, "customers")}
    batches, sent = defaultdict(list), {}
    for r in _rows(spark, folder, "booking_updates"):
        batches[r["batch_id"]].append(r)
        sent[r["batch_id"]] = min(sent.get(r["batch_id"], r["sent_at"]), r["sent_at"])
    arrived = sorted([(at, name, batches[name]) for name, at in sent.items()] + _python_files(spark, folder), key=lambda load: load[:2])
    stored, want = _rows(spark, folder, "bookings"), {}
    for at, name, rows in arrived:
        outcome, updated, inserted = "failed", 0, 0
        if rows is not None:
            [(_, outcome, _, updated, inserted)], stored = bruteforce.load(stored, [(name, rows)], properties, customers)
        day = want.setdefault(at.date(), [0] * 5)
        day[["applied", "rejected", "failed"].index(outcome)] += 1
        day[3] += updated
        day[4] += inserted
        done = [r["revenue"] or 0 for r in stored if r["status"] == "completed"]
        day[5:] = [len(stored), len(done), sum(done, Decimal(0))]
    got = {r.load_date: list(r)[1:] for r in jobs.daily_loads(spark, folder).collect()}
    assert got == want and sum(d[0] for d in want.values()) > 1


def _month(day):
    return f"{day:%Y-%m}"


def _pace(reports):
    """Replay all reports and look at every booking at the end of every month."""
    reports = sorted((r for r in reports if r[0] is not None), key=lambda r: _ascending(*r[1:]))
    months = sorted({_month(dt.date(y, m, 1)) for y in range(reports[0][1].year, reports[-1][1].year + 1) for m in range(1, 13)})
    state, out, at = {}, {}, 0
    for month in [m for m in months if _month(reports[0][1]) <= m <= _month(reports[-1][1])]:
        while at < len(reports) and _month(reports[at][1]) <= month:
            state[reports[at][0]] = reports[at][3:]
            at += 1
        for status, revenue, check_in in state.values():
            if status in ("confirmed", "completed") and check_in:
                n, total = out.get((month, _month(check_in)), (0, 0))
                out[month, _month(check_in)] = n + 1, total + (revenue or 0)
    return {(*k, *v) for k, v in out.items()}


def test_booking_pace_equals_a_replay_month_by_month(spark, folder):
    audit, updates = _rows(spark, folder, "load_audit"), _rows(spark, folder, "booking_updates")
    reports = [(r["booking_id"], r.get("loaded_at") or r["sent_at"], r["batch_id"], r["status"], r["revenue"], r["check_in_date"]) for r in audit + updates]
    got = jobs.booking_pace(spark, folder).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == _pace(reports)


def test_booking_pace_without_reports_is_empty(spark):
    none = spark.createDataFrame([], f"batch_id string, sent_at timestamp, {BATCH_DDL}")
    assert history.booking_pace(none.withColumnRenamed("sent_at", "loaded_at"), none).collect() == []


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 6), st.integers(1, 5)), min_size=1, max_size=30))
def test_sums_over_two_orders(points):
    below, upto = smaller_in_both(*map(np.array, zip(*points, strict=True)))
    for (x, y, _), less, most in zip(points, below, upto, strict=True):
        assert less == sum(n for a, b, n in points if a < x and b < y)
        assert most == sum(n for a, b, n in points if a < x and b <= y)


def _drift(rows):
    batches = defaultdict(list)
    for r in rows:
        batches[r["batch_id"]].append(r)

    def days(r, a, b):
        return (r[b] - r[a]).days if r[a] and r[b] else None
    measures = {"status": lambda r: r["status"], "revenue": lambda r: r["revenue"],
                "nights": lambda r: days(r, "check_in_date", "check_out_date"), "lead_days": lambda r: days(r, "booking_date", "check_in_date")}
    out, earlier = {}, []
    for name in sorted(batches, key=lambda b: (min(r["sent_at"] for r in batches[b]), b)):
        for measure, value in measures.items():
            a, b = Counter(map(value, batches[name])), Counter(map(value, earlier))
            n, m, gap, left, right = a.total(), b.total(), 0, 0, 0
            for v in sorted({*a, *b}, key=_ascending):
                left, right = left + a[v], right + b[v]
                gap = max(gap, abs(left / n - right / m)) if m else None
            out[name, measure] = n, m, gap, bool(m) and gap > 1.95 * ((n + m) / (n * m)) ** 0.5
        earlier += batches[name]
    return out


def test_feed_drift_equals_comparing_all_shares(spark, folder):
    want = _drift(_rows(spark, folder, "booking_updates"))
    got = {(r.batch_id, r.measure): tuple(r)[2:] for r in jobs.feed_drift(spark, folder).collect()}
    assert got.keys() == want.keys() and len({m for _, m in got}) == 4
    for key, (n, m, gap, drifted) in want.items():
        assert got[key] == (n, m, gap if gap is None else pytest.approx(gap, abs=1e-12), drifted), key


def test_a_batch_of_other_values_drifts(spark):
    # made-up feed: twenty batches alike, then one with tenfold revenue
    rows = spark.range(21 * 200).select(
        F.format_string("U%02d", F.floor(F.col("id") / 200)).alias("batch_id"), F.timestamp_seconds(F.floor(F.col("id") / 200)).alias("sent_at"),
        F.lit("completed").alias("status"), ((F.col("id") % 97) * F.when(F.col("id") >= 4000, 10).otherwise(1)).cast("decimal(12,2)").alias("revenue"),
        *(F.lit(f"2024-01-0{i}").cast("date").alias(c) for i, c in enumerate(("booking_date", "check_in_date", "check_out_date"), 1)))
    assert [(r.batch_id, r.measure) for r in feeds.feed_drift(rows).where("drifted").collect()] == [("U20", "revenue")]
    assert feeds.feed_drift(rows.limit(0)).collect() == []
