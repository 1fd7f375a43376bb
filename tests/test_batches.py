"""Change-batch views, stored tables and views against DuckDB SQL or plain-Python models."""

from collections import Counter

import pytest

from lodgewise import jobs
from lodgewise.plans import loads
from lodgewise.schemas import BOOKINGS, CUSTOMERS
from lodgewise.session import new_work_dir
from lodgewise.sources import partner
from lodgewise.sources.tables import read_table

WITH_SQL = ["classify_changes", "update_changed", "insert_new_bookings", "load_metrics", "lookup_bookings",
            "quarantine_rows", "write_bookings_table", "publish_gold_views"]


def test_recent_audit_is_the_ten_latest(spark, odd):
    rows = read_table(spark, odd, "load_audit").collect()

    def key(r):
        return (-r.loaded_at.timestamp(), r.booking_id is None, r.booking_id or "")

    want = sorted(rows, key=key)[:10]
    got = jobs.recent_audit(spark, odd).collect()
    assert [key(r) for r in got] == [key(r) for r in want]


def test_append_audit_copies_every_row_once(spark, odd):
    staged = read_table(spark, odd, "booking_updates")
    audit = jobs.append_audit(spark, odd)
    cols = ["batch_id", "booking_id", "status", "revenue"]
    assert Counter(tuple(r[c] for c in cols) for r in audit.collect()) == \
        Counter(tuple(r[c] for c in cols) for r in staged.collect())
    from pyspark.sql import functions as F
    per_batch = audit.groupBy("batch_id").agg(F.count_distinct("loaded_at")).collect()
    assert all(r[1] == 1 for r in per_batch)


def test_merge_partner_bookings_inserts_each_new_id_once(spark, odd):
    store = loads.BookingStore(spark, new_work_dir(spark, "test-merge"))
    loads.write_bookings_table(read_table(spark, odd, "bookings"), store.bookings)
    normalized = partner.normalize_partner_bookings(read_table(spark, odd, "partner_bookings"))
    stored_ids = {r.booking_id for r in read_table(spark, odd, "bookings").select("booking_id").collect()}
    inserted = loads.merge_partner_bookings(store, normalized).collect()
    ids = [r.booking_id for r in inserted]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.booking_id for r in normalized.collect()} - stored_ids
    source = {tuple(r) for r in normalized.collect()}
    assert all(tuple(r) in source for r in inserted)
    assert loads.merge_partner_bookings(store, normalized).count() == 0
    assert store.read_bookings().count() == read_table(spark, odd, "bookings").count() + len(ids)


def test_conform_tables_declares_columns(spark, sf0001):
    rows = jobs.conform_tables(spark, sf0001).collect()
    assert len(rows) == 26
    by = {(r.table_name, r.column_name): r for r in rows}
    assert by[("customers", "loyalty_tier")].default_value == "none"
    assert by[("lodgings", "star_rating")].data_type == "decimal(2,1)"
    assert by[("bookings", "revenue")].required and by[("bookings", "revenue")].default_value == "0"
    assert by[("lodgings", "is_active")].default_value == "true"
    assert spark.table("silver.bookings").count() == read_table(spark, sf0001, "bookings").count()
    comment = [r for r in spark.sql("DESCRIBE TABLE EXTENDED silver.bookings").collect() if r[0] == "Comment"]
    assert [r[1] for r in comment] == [BOOKINGS.description]


def test_conform_fills_absent_columns_with_defaults_only(spark):
    from lodgewise.plans import catalog
    df = spark.createDataFrame([("C1", "A", "B", "a@example.test", None)],
                               "customer_id string, first_name string, last_name string, email string, phone string")
    df2 = spark.createDataFrame([("C2", "A", "B", "b@example.test", None)],
                                "customer_id string, first_name string, last_name string, email string, "
                                "loyalty_tier string")
    root = new_work_dir(spark, "test-conform")
    catalog.ensure_databases(spark, root)
    catalog.conform_table(spark, df, CUSTOMERS, f"{root}/c1")
    row = spark.table("silver.customers").first()
    assert row.loyalty_tier == "none" and row.created_at is not None and row.phone is None
    catalog.conform_table(spark, df2, CUSTOMERS, f"{root}/c2")
    assert spark.table("silver.customers").first().loyalty_tier is None


def test_insert_if_absent_keeps_one_row_per_new_key(spark):
    from lodgewise.operators.merge import insert_if_absent
    target = spark.createDataFrame([("k1", 1)], "k string, v int")
    rows = spark.createDataFrame([("k1", 9), ("k2", 5), ("k2", 3), (None, 4), ("k3", None)], "k string, v int")
    assert sorted(tuple(r) for r in insert_if_absent(target, rows, "k").collect()) == [("k2", 3), ("k3", None)]
    ordered = spark.createDataFrame([("k2", 5, 1), ("k2", 3, 2)], "k string, v int, seq int")
    assert [tuple(r) for r in insert_if_absent(target, ordered, "k", order="seq").collect()] == [("k2", 5, 1)]
