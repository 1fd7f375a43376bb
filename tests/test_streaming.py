"""Streaming loads: equal to the batch load, and a stop between writes loses and repeats nothing."""

from collections import Counter

import pytest

from lodgewise import jobs
from lodgewise.plans import loads
from lodgewise.session import new_work_dir
from lodgewise.sources.tables import read_table
from lodgewise.streaming import bookings as stream

BUSINESS = ["booking_id", "property_id", "customer_id", "booking_date", "check_in_date", "check_out_date",
            "status", "revenue"]


def _bag(df):
    return Counter(tuple(r[c] for c in BUSINESS) for r in df.collect())


def _batch_ingest(spark, folder):
    store = loads.BookingStore(spark, new_work_dir(spark, "test-batch-ingest"))
    loads.write_bookings_table(read_table(spark, folder, "bookings"), store.bookings)
    results = loads.ingest_files(store, read_table(spark, folder, "landed_lines"),
                                 read_table(spark, folder, "lodgings"), read_table(spark, folder, "customers"))
    return store, {tuple(r) for r in results.collect()}


def test_stream_equals_batch_ingest(spark, sf0001):
    store, results = _batch_ingest(spark, sf0001)
    assert _bag(jobs.stream_bookings(spark, sf0001)) == _bag(store.read_bookings())
    metrics = jobs.stream_load_metrics(spark, sf0001).collect()
    assert {tuple(r)[:5] for r in metrics} == results
    assert len(metrics) == len({r.file_name for r in metrics})


def test_stop_after_logging_then_restart(spark, sf0001):
    _, results = _batch_ingest(spark, sf0001)
    expected_store, _ = _batch_ingest(spark, sf0001)

    store = loads.BookingStore(spark, new_work_dir(spark, "test-stream-restart"))
    loads.write_bookings_table(read_table(spark, sf0001, "bookings"), store.bookings)
    landing, checkpoint = f"{store.root}/landing", f"{store.root}/checkpoint"
    lodgings, customers = read_table(spark, sf0001, "lodgings"), read_table(spark, sf0001, "customers")
    stream.land_files(read_table(spark, sf0001, "landed_lines"), landing)

    def stop_midway(batch, epoch_id):
        staged, settled = loads.file_batches(batch)
        loads.load_batches(store, staged, lodgings, customers, run_id=f"epoch-{epoch_id}",
                           settled=settled, stop_before_publish=True)
        raise RuntimeError("stopped between logging and publishing")  # simulated crash

    query = (spark.readStream.schema(stream.LINES_DDL).parquet(landing).writeStream.foreachBatch(stop_midway)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    with pytest.raises(Exception):
        query.awaitTermination()
    assert _bag(store.read_bookings()) == _bag(read_table(spark, sf0001, "bookings"))

    stream.start_booking_load(spark, store, landing, checkpoint, lodgings, customers)
    assert _bag(store.read_bookings()) == _bag(expected_store.read_bookings())
    log = store.read_log().collect()
    assert {(r.batch_id, r.outcome, r.staged, r.updated, r.inserted) for r in log} == results
    assert len(log) == len(results)
