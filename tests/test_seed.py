"""The seed scenario: published report figures and the sample load."""

import datetime as dt
from decimal import Decimal

import seed
from lodgewise.operators.changes import with_batch_order
from lodgewise.plans import loads, reports
from lodgewise.session import new_work_dir


def test_property_revenue_on_seed(spark):
    rows = reports.property_revenue(seed.lodgings(spark), seed.bookings(spark)).collect()
    got = [(r.property_id, r.completed_bookings, r.total_revenue, r.avg_revenue_per_booking, r.avg_stay_nights)
           for r in rows]
    assert got == [
        ("P001", 3, Decimal("3580.00"), Decimal("1193.33"), Decimal("4.7")),
        ("P005", 1, Decimal("2100.00"), Decimal("2100.00"), Decimal("7.0")),
        ("P003", 1, Decimal("1800.00"), Decimal("1800.00"), Decimal("5.0")),
        ("P002", 2, Decimal("840.00"), Decimal("420.00"), Decimal("3.0")),
        ("P004", 1, Decimal("210.00"), Decimal("210.00"), Decimal("3.0")),
    ]


def test_executive_summary_and_ranks_on_seed(spark):
    s = reports.gold_executive_summary(seed.bookings(spark)).first()
    assert tuple(s) == (14, 8, 3, 3, Decimal("8530.00"), Decimal("6050.00"), Decimal("21.43"))
    ranks = [(r.customer_id, r.total_spend, r.spend_rank)
             for r in reports.top_customers(seed.customers(spark), seed.bookings(spark)).collect()]
    assert [r[0] for r in ranks] == ["C006", "C004", "C007", "C001", "C002", "C003", "C008", "C005"]
    assert [r[2] for r in ranks] == list(range(1, 9))


def test_sample_load_then_replay_under_new_id(spark):
    store = loads.BookingStore(spark, new_work_dir(spark, "seed-load"))
    loads.write_bookings_table(seed.bookings(spark), store.bookings)
    lod, cust = seed.lodgings(spark), seed.customers(spark)
    first = loads.load_batches(store, with_batch_order(seed.batch(spark, "b1", dt.datetime(2024, 4, 3)), "sent_at"),
                               lod, cust).collect()
    assert [(r.outcome, r.staged, r.updated, r.inserted) for r in first] == [("applied", 4, 1, 2)]
    assert store.read_bookings().count() == 16
    assert store.read_audit().count() == 4
    summary = reports.gold_executive_summary(store.read_bookings()).first()
    assert tuple(summary) == (16, 9, 3, 4, Decimal("10030.00"), Decimal("8500.00"), Decimal("18.75"))

    again = loads.load_batches(store, with_batch_order(seed.batch(spark, "b2", dt.datetime(2024, 4, 4)), "sent_at"),
                               lod, cust).collect()
    assert [(r.outcome, r.staged, r.updated, r.inserted) for r in again] == [("applied", 4, 0, 0)]
    assert store.read_bookings().count() == 16
    assert store.read_audit().count() == 8
    b009 = store.read_bookings().where("booking_id = 'B009'").first()
    assert b009.status == "completed" and b009.updated_at != seed.STAMP
    b012 = store.read_bookings().where("booking_id = 'B012'").first()
    assert b012.updated_at == seed.STAMP
    kpis = {r.property_id: (r.completed_bookings, r.total_revenue) for r in store.read_kpis().collect()}
    assert kpis["P001"] == (4, Decimal("5080.00"))


def test_rerun_of_logged_batches_changes_nothing_and_finishes_a_stopped_run(spark):
    store = loads.BookingStore(spark, new_work_dir(spark, "seed-rerun"))
    loads.write_bookings_table(seed.bookings(spark), store.bookings)
    lod, cust = seed.lodgings(spark), seed.customers(spark)
    b1 = with_batch_order(seed.batch(spark, "b1", dt.datetime(2024, 4, 3)), "sent_at")

    # a run that logs its batch and stops before publishing leaves the stored table as it was
    stopped = loads.load_batches(store, b1, lod, cust, stop_before_publish=True).collect()
    assert [(r.outcome, r.staged, r.updated, r.inserted) for r in stopped] == [("applied", 4, 1, 2)]
    assert store.read_bookings().count() == 14

    # the same batch again: already logged, so nothing is judged, but the stopped run is published
    rerun = loads.load_batches(store, b1, lod, cust).collect()
    assert rerun == []
    assert store.read_bookings().count() == 16
    assert store.read_log().count() == 1
    assert store.read_audit().count() == 4
    kpis = {r.property_id: (r.completed_bookings, r.total_revenue) for r in store.read_kpis().collect()}
    assert kpis["P001"] == (4, Decimal("5080.00"))

    before = sorted(map(tuple, store.read_bookings().collect()), key=repr)
    assert loads.load_batches(store, b1, lod, cust).collect() == []
    assert sorted(map(tuple, store.read_bookings().collect()), key=repr) == before
    assert store.read_log().count() == 1
