"""Stored monthly totals after loads: equal to a full rebuild, with only the written months renewed."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
import seed

from lodgewise import jobs
from lodgewise.operators.changes import with_batch_order
from lodgewise.plans import loads
from lodgewise.session import new_work_dir
from lodgewise.sources.tables import read_table


def _totals(bookings, known):
    out = defaultdict(lambda: [0, Decimal(0)])
    for b in bookings:
        if b.status == "completed" and b.property_id in known:
            out[b.property_id, f"{b.check_in_date:%Y-%m}"][0] += 1
            out[b.property_id, f"{b.check_in_date:%Y-%m}"][1] += b.revenue or 0
    return out


def test_totals_before_and_after_all_loads(spark, odd):
    known = {r.property_id for r in read_table(spark, odd, "lodgings").collect()}
    store = jobs._new_store(spark, odd, "totals-test")
    jobs._load_updates(spark, odd, store)
    before, after = _totals(read_table(spark, odd, "bookings").collect(), known), _totals(store.read_bookings().collect(), known)
    want = sorted((*k, *after[k], *before[k]) for k in {*before, *after})
    assert sorted(map(tuple, jobs.refresh_monthly_kpis(spark, odd).collect())) == want
    assert before != after


@pytest.fixture
def store(spark):
    store = loads.BookingStore(spark, new_work_dir(spark, "months-test"))
    loads.write_bookings_table(seed.bookings(spark), store.bookings)
    return store


def _files(spark, store):
    return {month: {r[0] for r in rows} for month in (r[0] for r in store.read_month_totals().select("check_in_month").distinct().collect())
            if (rows := store.read_month_totals().where(f"check_in_month = '{month}'").selectExpr("input_file_name()").distinct().collect())}


def test_a_load_renews_only_the_months_it_writes(spark, store):
    before = _files(spark, store)
    # made-up batch: the only completed stay of March's second property is cancelled
    rows = [("B006", "P005", "C006", "02-15", "03-10", 7, "cancelled", 0), ("B005", "P004", "C005", "02-01", "03-01", 3, "cancelled", 0),
            ("B007", "P001", "C007", "02-20", "03-15", 5, "cancelled", 0)]
    loads.load_batches(store, with_batch_order(seed.batch(spark, "b1", dt.datetime(2024, 4, 3), rows), "sent_at"), seed.lodgings(spark), seed.customers(spark))
    after = _files(spark, store)
    assert {m for m in after if after[m] != before.get(m)} == {"2024-03"}
    assert all(r.completed_bookings == 0 and r.total_revenue == 0 for r in store.read_month_totals().where("check_in_month = '2024-03'").collect())
    kept = sorted(map(str, store.read_kpis().drop("computed_at").collect()))
    full = loads.refresh_property_kpis(store, seed.lodgings(spark), loads.now_utc(), store.read_bookings())
    assert sorted(map(str, full.drop("computed_at").collect())) == kept
