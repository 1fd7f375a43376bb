"""Loads that are repeated, stopped or labelled alike never lose or invent data."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import seed
from lodgewise.functions.columns import bucket_index
from lodgewise.operators.changes import with_batch_order
from lodgewise.plans import catalog, loads, reports
from lodgewise.session import new_work_dir


@pytest.fixture
def store(spark):
    store = loads.BookingStore(spark, new_work_dir(spark, "load-safety"))
    loads.write_bookings_table(seed.bookings(spark), store.bookings)
    return store


def _batch(spark, name, *rows, day=3):
    return with_batch_order(seed.batch(spark, name, dt.datetime(2024, 4, day), rows), "sent_at")


B009 = ("B009", "P001", "C001", "03-10", "05-01", 6)


def test_a_repeated_run_id_keeps_later_updates(spark, store):
    lod, cust = seed.lodgings(spark), seed.customers(spark)
    loads.load_batches(store, _batch(spark, "b1", (*B009, "completed", 1500)), lod, cust, run_id="epoch-0")
    loads.load_batches(store, _batch(spark, "b2", (*B009, "cancelled", 0)), lod, cust, run_id="epoch-1")
    other = ("B016", "P003", "C008", "04-02", "07-01", 6, "confirmed", 2200)
    loads.load_batches(store, _batch(spark, "b3", other), lod, cust, run_id="epoch-0")
    assert store.read_bookings().where("booking_id = 'B009'").first().status == "cancelled"
    assert store.read_bookings().count() == 15
    assert all(r.elapsed_seconds > 0 for r in store.read_log().collect())


def test_a_batch_that_turns_rejected_leaves_nothing(spark, store):
    lod, cust = seed.lodgings(spark), seed.customers(spark)
    new = _batch(spark, "b1", ("B016", "P003", "C008", "04-02", "07-01", 6, "confirmed", 2200))
    # stopped before it could log: its folder is written, its batch is not in the log
    loads.load_batches(store, new, lod, cust, run_id="r", stop_before_publish=True)
    store.log = store.log + "-lost"
    again = loads.load_batches(store, new, lod, cust.where("customer_id <> 'C008'"), run_id="r").collect()
    assert [r.outcome for r in again] == ["rejected"]
    assert store.read_bookings().where("booking_id = 'B016'").isEmpty()
    assert store.read_audit().isEmpty()


def test_views_show_a_new_month_without_refresh(spark, store):
    lod, cust = seed.lodgings(spark), seed.customers(spark)
    catalog.register_silver(spark, store.root, store.bookings, lod, cust)
    catalog.publish_gold_views(spark)
    loads.load_batches(store, _batch(spark, "b1", ("B020", "P003", "C008", "04-02", "09-01", 6, "completed", 900)), lod, cust)
    for view, report in (("vw_executive_summary", reports.gold_executive_summary(store.read_bookings())),
                         ("vw_monthly_revenue", reports.gold_monthly_revenue(store.read_bookings())),
                         ("vw_property_revenue_report", reports.gold_property_revenue(lod, store.read_bookings())),
                         ("vw_top_customers", reports.gold_top_customers(cust, store.read_bookings()))):
        assert sorted(map(tuple, spark.table(f"gold.{view}").collect())) == sorted(map(tuple, report.collect())), view
    assert "2024-09" in {r.month for r in spark.table("gold.vw_monthly_revenue").collect()}


def test_quarantine_loads_accepted_rows_once(spark, store):
    rows = [("B017", "P003", "C008", "04-02", "07-01", 6, "confirmed", 100),
            ("B018", "P003", "C008", "04-02", "07-01", 6, "paid", 100)]
    late = [("B019", "P003", "C008", "04-02", "07-01", 6, "confirmed", 100)]
    # one batch whose rows disagree on when it was sent
    staged = seed.batch(spark, "b1", dt.datetime(2024, 4, 3), rows).union(seed.batch(spark, "b1", dt.datetime(2024, 4, 4), late))
    for _ in range(2):
        loads.quarantine_batches(store, staged, seed.lodgings(spark), seed.customers(spark))
    assert [(r.outcome, r.staged, r.inserted) for r in store.read_log().collect()] == [("applied", 2, 2)]
    assert store.read_bookings().count() == 16
    assert [r.booking_id for r in spark.read.parquet(store.quarantine).collect()] == ["B018"]


def test_a_file_with_a_header_alone_is_reported(spark, store):
    lines = spark.createDataFrame([("empty.csv", dt.datetime(2024, 4, 3), 1, "booking_id")],
                                  "file_name string, landed_at timestamp, line_no int, line string")
    loads.ingest_files(store, lines, seed.lodgings(spark), seed.customers(spark))
    assert [tuple(r)[1:6] for r in store.read_log().collect()] == [("empty.csv", "applied", 0, 0, 0)]


def test_many_cuts(spark):
    cuts = [float(i) for i in range(5_000)]
    values = spark.createDataFrame([(-1.0,), (0.0,), (2499.5,), (4999.0,), (None,)], "v double")
    got = [tuple(r) for r in values.select(bucket_index(F.col("v"), cuts), bucket_index(F.col("v"), cuts, strict=True)).collect()]
    assert got == [(0, 0), (1, 0), (2500, 2500), (5000, 4999), (0, 0)]


def test_cancellation_and_ranking_by_hand(spark):
    lod, cust, book = seed.lodgings(spark), seed.customers(spark), seed.bookings(spark)
    for report in (reports.cancellation_rate, reports.cancellation_rate_booked_only):
        rates = {r.property_name: (r.total_bookings, r.completed, r.cancelled, r.confirmed, str(r.cancellation_rate_pct))
                 for r in report(lod, book).collect()}
        assert rates == {"Property 1": (5, 3, 1, 1, "20.00"), "Property 2": (3, 2, 1, 0, "33.33"),
                         "Property 3": (2, 1, 0, 1, "0.00"), "Property 4": (2, 1, 1, 0, "50.00"),
                         "Property 5": (2, 1, 0, 1, "0.00")}
    gold = sorted(((r.customer_id, r.completed_stays, str(r.lifetime_spend), r.spend_rank)
                   for r in reports.gold_top_customers(cust, book).collect()), key=lambda r: r[3])
    assert gold == [("C006", 1, "2100.00", 1), ("C004", 1, "1800.00", 2), ("C007", 1, "1350.00", 3), ("C001", 1, "1250.00", 4),
                    ("C002", 1, "980.00", 5), ("C003", 1, "560.00", 6), ("C008", 1, "280.00", 7), ("C005", 1, "210.00", 8)]
    seasons = {r.property_id: (r.first_completed_stay.isoformat(), r.last_completed_stay.isoformat())
               for r in reports.gold_property_revenue(lod, book).collect()}
    assert seasons["P001"] == ("2024-01-15", "2024-03-15") and seasons["P002"] == ("2024-02-10", "2024-04-01")
