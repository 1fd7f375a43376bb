"""Named jobs: each takes a session and the folder holding the tables.

Every job reads the tables it needs from ``folder`` (``<folder>/<table>.parquet``)
and returns a DataFrame.  Jobs that store tables write them under a fresh run
folder inside the cluster's shared folder (``spark.checkpoint.dir``) and
return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.operators import changes, quality
from lodgewise.plans import catalog, feeds, history, loads, people, reports, stays
from lodgewise.session import new_work_dir, pinned
from lodgewise.sources import landed, partner
from lodgewise.sources.tables import read_table, table_path
from lodgewise.streaming import bookings as stream


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _published(spark: SparkSession, folder: str, view: str) -> DataFrame:
    """Publish a dashboard view over the tables of ``folder`` and return its rows."""
    paths = {name: table_path(folder, name) for name in ("lodgings", "customers", "bookings")}
    catalog.register_files(spark, new_work_dir(spark, "dashboard-views"), paths)
    return catalog.publish_view(spark, view)


# Reports over the stored tables.

def property_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.property_revenue(_t(spark, folder, "lodgings"), _t(spark, folder, "bookings"))


def gold_property_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "vw_property_revenue_report")


def property_revenue_all(spark: SparkSession, folder: str) -> DataFrame:
    return reports.property_revenue_all(_t(spark, folder, "lodgings"), _t(spark, folder, "bookings"))


def status_by_property(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_by_property(_t(spark, folder, "lodgings"), _t(spark, folder, "bookings"))


def status_by_property_booked_only(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_by_property_booked_only(_t(spark, folder, "lodgings"), _t(spark, folder, "bookings"))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue(_t(spark, folder, "bookings"))


def gold_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "vw_monthly_revenue")


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(_t(spark, folder, "customers"), _t(spark, folder, "bookings"))


def gold_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "vw_top_customers")


def top_customers_top_n(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers_top_n(_t(spark, folder, "customers"), _t(spark, folder, "bookings"), 100)


def revenue_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_at_risk(_t(spark, folder, "lodgings"), _t(spark, folder, "bookings"))


def cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cancellation_rate(_t(spark, folder, "lodgings"), _t(spark, folder, "bookings"))


def cancellation_rate_booked_only(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cancellation_rate_booked_only(_t(spark, folder, "lodgings"), _t(spark, folder, "bookings"))


def gold_executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "vw_executive_summary")


def booking_details(spark: SparkSession, folder: str) -> DataFrame:
    return reports.booking_details(_t(spark, folder, "bookings"), _t(spark, folder, "lodgings"),
                                   _t(spark, folder, "customers"))


def revenue_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_status(_t(spark, folder, "bookings"))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_history(_t(spark, folder, "customers"), _t(spark, folder, "bookings"))


def partner_property_revenue_all(spark: SparkSession, folder: str) -> DataFrame:
    return reports.partner_property_revenue_all(_t(spark, folder, "lodgings"),
                                                _t(spark, folder, "partner_bookings"))


def partner_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.partner_customer_history(_t(spark, folder, "partner_guests"),
                                            _t(spark, folder, "partner_bookings"))


def partner_booking_details(spark: SparkSession, folder: str) -> DataFrame:
    return reports.partner_booking_details(_t(spark, folder, "partner_bookings"), _t(spark, folder, "lodgings"),
                                           _t(spark, folder, "partner_guests"))


def partner_revenue_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return reports.partner_revenue_by_status(_t(spark, folder, "partner_bookings"))


# Data-quality checks over the stored tables.

def _stored(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _t(spark, folder, "customers"), _t(spark, folder, "lodgings"), _t(spark, folder, "bookings")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(*_stored(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_keys(*_stored(spark, folder))


def check_unique_emails(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_emails(_t(spark, folder, "customers"))


def check_booking_references(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_booking_references(_t(spark, folder, "bookings"), _t(spark, folder, "lodgings"),
                                            _t(spark, folder, "customers"))


def check_allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_allowed_values(*_stored(spark, folder))


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_ranges(_t(spark, folder, "lodgings"), _t(spark, folder, "bookings"))


def check_stay_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_stay_dates(_t(spark, folder, "bookings"))


def check_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_lengths(*_stored(spark, folder))


def validate_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_all_tables(*_stored(spark, folder))


# The partner feed.

def normalize_partner_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return partner.normalize_partner_bookings(_t(spark, folder, "partner_bookings"))


def normalize_partner_guests(spark: SparkSession, folder: str) -> DataFrame:
    return partner.normalize_partner_guests(_t(spark, folder, "partner_guests"))


def validate_partner_feed(spark: SparkSession, folder: str) -> DataFrame:
    normalized = partner.normalize_partner_bookings(_t(spark, folder, "partner_bookings"))
    return quality.validate_partner_feed(normalized, _t(spark, folder, "lodgings"),
                                         _t(spark, folder, "partner_guests"))


# Change batches judged against the stored tables alone.

def _updates(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "booking_updates")


def classify_changes(spark: SparkSession, folder: str) -> DataFrame:
    return changes.classify_changes(_updates(spark, folder), _t(spark, folder, "bookings"))


def update_changed(spark: SparkSession, folder: str) -> DataFrame:
    return changes.update_changed(_updates(spark, folder), _t(spark, folder, "bookings"))


def insert_new_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return changes.insert_new_bookings(_updates(spark, folder), _t(spark, folder, "bookings"))


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return changes.load_metrics(_updates(spark, folder), _t(spark, folder, "bookings"))


def lookup_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return changes.lookup_bookings(_t(spark, folder, "bookings"), _updates(spark, folder))


def validate_batches(spark: SparkSession, folder: str) -> DataFrame:
    staged = changes.with_batch_order(_updates(spark, folder), "sent_at")
    return loads.validate_batches(staged, _t(spark, folder, "bookings"), _t(spark, folder, "lodgings"),
                                  _t(spark, folder, "customers"))


def recent_audit(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` latest audit rows (latest load first, then booking id, NULL last)."""
    return (_t(spark, folder, "load_audit")
            .orderBy(F.col("loaded_at").desc_nulls_last(), F.col("booking_id").asc_nulls_last())
            .limit(n))


# Jobs that store tables: each runs in a fresh store under the shared folder.

def _new_store(spark: SparkSession, folder: str, purpose: str) -> loads.BookingStore:
    store = loads.BookingStore(spark, new_work_dir(spark, purpose))
    loads.write_bookings_table(_t(spark, folder, "bookings"), store.bookings)
    return store


def _load_updates(spark: SparkSession, folder: str, store: loads.BookingStore) -> DataFrame:
    staged = changes.with_batch_order(_updates(spark, folder), "sent_at")
    return loads.load_batches(store, staged, _t(spark, folder, "lodgings"), _t(spark, folder, "customers"))


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every change batch in order into a stored copy of bookings; one outcome row per batch."""
    store = _new_store(spark, folder, "incremental-load")
    _load_updates(spark, folder, store)
    return store.read_log().select("batch_id", "outcome", "staged", "updated", "inserted")


def lookup_bookings_after_load(spark: SparkSession, folder: str) -> DataFrame:
    store = _new_store(spark, folder, "lookup-after-load")
    _load_updates(spark, folder, store)
    applied = store.read_log().where(F.col("outcome") == "applied").select("batch_id")
    staged_ids = _updates(spark, folder).join(applied, "batch_id", "left_semi")
    return changes.lookup_bookings(store.read_bookings(), staged_ids)


def executive_summary_after_load(spark: SparkSession, folder: str) -> DataFrame:
    store = _new_store(spark, folder, "summary-after-load")
    _load_updates(spark, folder, store)
    return reports.gold_executive_summary(store.read_bookings())


def append_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Copy every staged row into an audit table partitioned by batch_id, and read it back."""
    store = loads.BookingStore(spark, new_work_dir(spark, "append-audit"))
    rows = changes.audit_rows(_updates(spark, folder), F.lit(loads.now_utc()))
    loads.write_audit(rows, store.audit)
    return store.read_audit()


# Landed CSV files.

def read_booking_files(spark: SparkSession, folder: str) -> DataFrame:
    return landed.read_booking_lines(_t(spark, folder, "landed_lines"))


def cast_booking_rows(spark: SparkSession, folder: str) -> DataFrame:
    return landed.cast_booking_rows(landed.read_booking_lines(_t(spark, folder, "landed_lines")))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return landed.quality_report(_t(spark, folder, "landed_lines"))


def ingest_booking_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed file, in landing order, into a stored copy of bookings; one row per file."""
    store = _new_store(spark, folder, "ingest-files")
    loads.ingest_files(store, _t(spark, folder, "landed_lines"), _t(spark, folder, "lodgings"),
                       _t(spark, folder, "customers"))
    return store.read_log().select(F.col("batch_id").alias("file_name"), "outcome", "staged", "updated", "inserted")


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Split staged rows into accepted and quarantined (with reasons); load the accepted ones."""
    store = _new_store(spark, folder, "quarantine")
    return loads.quarantine_batches(store, _updates(spark, folder), _t(spark, folder, "lodgings"),
                                    _t(spark, folder, "customers"))


def replay_quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine failing change rows, then repair their spelling and load those that pass."""
    store = _new_store(spark, folder, "replay")
    parts = _updates(spark, folder), _t(spark, folder, "lodgings"), _t(spark, folder, "customers")
    loads.quarantine_batches(store, *parts)
    return loads.replay_quarantined(store, *parts)


def repair_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """The stored bookings after a repair: valid rows only, one per booking."""
    store = _new_store(spark, folder, "repair")
    return loads.repair_bookings(store, _t(spark, folder, "lodgings"), _t(spark, folder, "customers")).drop("check_in_month")


def daily_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Load both change feeds into one stored copy of bookings; outcomes and totals per day."""
    store = _new_store(spark, folder, "daily-loads")
    arrivals = loads.load_feeds(store, _updates(spark, folder), *(_t(spark, folder, n) for n in ("landed_lines", "lodgings", "customers")))
    return loads.daily_loads(store, _t(spark, folder, "bookings"), arrivals)


def refresh_property_kpis(spark: SparkSession, folder: str) -> DataFrame:
    store = loads.BookingStore(spark, new_work_dir(spark, "property-kpis"))
    return loads.refresh_property_kpis(store, _t(spark, folder, "lodgings"), loads.now_utc(), _t(spark, folder, "bookings"))


def refresh_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Load the change batches and compare the stored monthly totals, of which only the written months are renewed."""
    store = _new_store(spark, folder, "monthly-kpis")
    before = pinned(store.read_month_totals())
    _load_updates(spark, folder, store)
    return loads.compare_month_totals(before, store.read_month_totals(), _t(spark, folder, "lodgings"))


def property_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored KPI table, then report from it alone."""
    store = loads.BookingStore(spark, new_work_dir(spark, "dashboard"))
    loads.refresh_property_kpis(store, _t(spark, folder, "lodgings"), loads.now_utc(), _t(spark, folder, "bookings"))
    return reports.property_dashboard(store.read_kpis())


def write_bookings_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store bookings partitioned by check-in month and read the stored table back."""
    store = _new_store(spark, folder, "bookings-table")
    return store.read_bookings()


def merge_partner_bookings(spark: SparkSession, folder: str) -> DataFrame:
    store = _new_store(spark, folder, "partner-merge")
    normalized = partner.normalize_partner_bookings(_t(spark, folder, "partner_bookings"))
    return loads.merge_partner_bookings(store, normalized)


def conform_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store customers, lodgings and bookings with declared schemas and descriptions; list their columns."""
    root = new_work_dir(spark, "conformed")
    tables = {n: _t(spark, folder, n) for n in ("customers", "lodgings", "bookings")}
    return catalog.conform_tables(spark, root, tables)


def publish_gold_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the stored tables and publish the four dashboard views over them."""
    store = _new_store(spark, folder, "gold-views")
    catalog.register_silver(spark, store.root, store.bookings, _t(spark, folder, "lodgings"),
                            _t(spark, folder, "customers"))
    return catalog.publish_gold_views(spark)


# Streaming loads of landed files.  Files land in arrival waves; after each wave the stream is
# started from its checkpoint, processes what landed, and stops, so every run is a restart.

STREAM_WAVES = 3


def _stream_setup(spark: SparkSession, folder: str, purpose: str):
    store = _new_store(spark, folder, purpose)
    lines = stream.landing_waves(_t(spark, folder, "landed_lines"), STREAM_WAVES).persist()
    return store, lines, f"{store.root}/landing", f"{store.root}/stream_checkpoint"


def _run_waves(spark: SparkSession, folder: str, purpose: str, start) -> loads.BookingStore:
    store, lines, landing, checkpoint = _stream_setup(spark, folder, purpose)
    lodgings, customers = _t(spark, folder, "lodgings"), _t(spark, folder, "customers")
    for wave in range(STREAM_WAVES):
        stream.land_files(lines.where(F.col("wave") == wave).drop("wave"), landing)
        start(spark, store, landing, checkpoint, lodgings, customers)
    lines.unpersist()
    return store


def stream_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """The bookings table after streaming every landed file in, one all-or-nothing batch per file."""
    store = _run_waves(spark, folder, "stream-bookings", stream.start_booking_load)
    return store.read_bookings().drop("check_in_month")


def stream_load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landed file: the streaming load's outcome, counts and processing time."""
    store = _run_waves(spark, folder, "stream-metrics", stream.start_booking_load)
    return store.read_log().select(F.col("batch_id").alias("file_name"), "outcome", "staged", "updated",
                                   "inserted", "loaded_at")


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table after streaming every landed file: failing lines with their reasons."""
    store = _run_waves(spark, folder, "stream-quarantine", stream.start_quarantine_load)
    return stream.read_quarantine(spark, store)


# Added reports.

def occupancy_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.occupancy_by_month(_t(spark, folder, "lodgings"), _t(spark, folder, "bookings"))


def booking_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    return reports.booking_lead_time(_t(spark, folder, "lodgings"), _t(spark, folder, "bookings"))


def loyalty_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.loyalty_revenue(_t(spark, folder, "customers"), _t(spark, folder, "bookings"))


def late_batches(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.late_batches(_t(spark, folder, "booking_updates"))


def feed_drift(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.feed_drift(_t(spark, folder, "booking_updates"))


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.load_history(_t(spark, folder, "load_audit"))


def repeat_guests(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeat_guests(_t(spark, folder, "customers"), _t(spark, folder, "bookings"))


# Guests and stays looked at across records and over time.

def customer_master(spark: SparkSession, folder: str) -> DataFrame:
    return people.customer_master(_t(spark, folder, "customers"), _t(spark, folder, "bookings"))


def booking_change_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.booking_change_history(_t(spark, folder, "load_audit"), _updates(spark, folder))


def reconcile_audit(spark: SparkSession, folder: str) -> DataFrame:
    return history.reconcile_audit(_t(spark, folder, "load_audit"), _t(spark, folder, "bookings"))


def booking_pace(spark: SparkSession, folder: str) -> DataFrame:
    return history.booking_pace(_t(spark, folder, "load_audit"), _updates(spark, folder))


def overbooked_periods(spark: SparkSession, folder: str) -> DataFrame:
    return stays.overbooked_periods(_t(spark, folder, "lodgings"), _t(spark, folder, "bookings"))


def revenue_per_available_night(spark: SparkSession, folder: str) -> DataFrame:
    return stays.revenue_per_available_night(_t(spark, folder, "lodgings"), _t(spark, folder, "bookings"))


def price_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return stays.price_anomalies(_t(spark, folder, "bookings"))


def revenue_year_on_year(spark: SparkSession, folder: str, first: dt.date = dt.date(2025, 7, 1),
                         last: dt.date = dt.date(2025, 9, 30)) -> DataFrame:
    """By default the third quarter of 2025 beside that of 2024."""
    return stays.revenue_year_on_year(_t(spark, folder, "lodgings"), _t(spark, folder, "bookings"), first, last)
