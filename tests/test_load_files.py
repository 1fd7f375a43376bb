"""How loads lay out the files that they write; all rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import seed
from lodgewise.operators.changes import with_batch_order
from lodgewise.plans import loads
from lodgewise.session import new_work_dir


@pytest.fixture
def store(spark):
    return loads.BookingStore(spark, new_work_dir(spark, "load-files"))


def _load(spark, store, name, **options):
    rows = [(f"N{name}{i}", "P001", "C001", "03-10", "05-01", 6, "completed", 1500) for i in range(5)]
    staged = with_batch_order(seed.batch(spark, name, dt.datetime(2024, 4, 3), rows), "sent_at")
    loads.load_batches(store, staged, seed.lodgings(spark), seed.customers(spark), **options)


def test_no_file_of_the_stored_table_is_long(spark, store, monkeypatch):
    monkeypatch.setattr(loads, "ROWS_PER_FILE", 2)

    def longest():
        return store.read_bookings().groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]

    loads.write_bookings_table(seed.bookings(spark), store.bookings)
    assert longest() <= 2
    _load(spark, store, "b1")
    assert store.read_bookings().count() == 14 + 5 and longest() <= 2


def test_only_the_audit_table_has_a_folder_for_every_batch(spark, store):
    loads.write_bookings_table(seed.bookings(spark), store.bookings)
    _load(spark, store, "b1", stop_before_publish=True)
    waiting = spark.read.parquet(store.run_audit(store.read_log().first().run_id))
    assert waiting.count() == 5 and not any("batch_id=" in f for f in waiting.inputFiles())
    _load(spark, store, "b2")
    assert {r.batch_id: r["count"] for r in store.read_audit().groupBy("batch_id").count().collect()} == {"b1": 5, "b2": 5}
    assert all("batch_id=" in f for f in store.read_audit().inputFiles())
