"""The distributed load against a one-batch-at-a-time Python model, on real and odd tables."""

from collections import Counter

import pytest

import bruteforce
from lodgewise import jobs
from lodgewise.operators.changes import with_batch_order
from lodgewise.plans import loads
from lodgewise.session import new_work_dir
from lodgewise.sources.tables import read_table


def _inputs(spark, folder):
    stored = [r.asDict() for r in read_table(spark, folder, "bookings").collect()]
    updates = read_table(spark, folder, "booking_updates").collect()
    by_batch, first_sent = {}, {}
    for r in updates:
        by_batch.setdefault(r.batch_id, []).append(r.asDict())
        first_sent[r.batch_id] = min(first_sent.get(r.batch_id, r.sent_at), r.sent_at)
    batches = [(b, by_batch[b]) for _, b in sorted((t, b) for b, t in first_sent.items())]
    props = {r.property_id for r in read_table(spark, folder, "lodgings").collect()}
    custs = {r.customer_id for r in read_table(spark, folder, "customers").collect()}
    return stored, batches, props, custs


@pytest.mark.parametrize("which,buckets", [("sf001", None), ("odd", None), ("sf001", 4)])
def test_incremental_load_matches_one_by_one(spark, which, buckets, request):
    folder = request.getfixturevalue(which)
    stored, batches, props, custs = _inputs(spark, folder)
    expected, final = bruteforce.load(stored, batches, props, custs)

    store = loads.BookingStore(spark, new_work_dir(spark, "test-load"))
    assert loads.write_bookings_table(read_table(spark, folder, "bookings"), store.bookings, buckets) == (buckets or 1)
    assert store.buckets() == (buckets or 1)
    staged = with_batch_order(read_table(spark, folder, "booking_updates"), "sent_at")
    loads.load_batches(store, staged, read_table(spark, folder, "lodgings"), read_table(spark, folder, "customers"))
    got = {tuple(r) for r in store.read_log().select("batch_id", "outcome", "staged", "updated", "inserted").collect()}
    assert got == set(expected)
    assert Counter(o for _, o, *_ in expected)["applied"] > 0

    cols = bruteforce.COLS
    got_rows = Counter(tuple(r[c] for c in cols) for r in store.read_bookings().collect())
    want_rows = Counter(tuple(r[c] for c in cols) for r in final)
    assert got_rows == want_rows
    # rows the load wrote carry a new update stamp; the others keep theirs
    before = {(r["booking_id"], r["status"], r["revenue"], r["updated_at"]) for r in stored}
    changed = Counter(r["booking_id"] for r in final if r["_changed"])
    got_changed = Counter(r.booking_id for r in store.read_bookings().collect()
                          if (r.booking_id, r.status, r.revenue, r.updated_at) not in before)
    assert got_changed == changed


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_validate_batches_matches_one_by_one(spark, which, request):
    folder = request.getfixturevalue(which)
    stored, batches, props, custs = _inputs(spark, folder)
    expected = {(b, o, tuple(r)) for b, o, r in bruteforce.validate(stored, batches, props, custs)}
    got = {(r.batch_id, r.outcome, tuple(r.reasons)) for r in jobs.validate_batches(spark, folder).collect()}
    assert got == expected
