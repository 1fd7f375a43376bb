"""Replaying quarantined change rows: the judgement against plain Python, and what each replay loads."""

from collections import Counter, defaultdict

import pytest
import seed
from pyspark.sql import functions as F

from lodgewise import jobs
from lodgewise.plans import loads
from lodgewise.schemas import BATCH_COLUMNS, BATCH_DDL
from lodgewise.session import new_work_dir
from lodgewise.sources.tables import read_table

TEXT = ("booking_id", "property_id", "customer_id", "status")


def _reasons(rows, properties, customers):
    """Sorted reasons to hold back each of a batch's rows (dicts)."""
    said = defaultdict(set)
    for r in rows:
        said[r["booking_id"]].add((r["status"], r["revenue"]))
    out = []
    for r in rows:
        found = {f"not_null:{c}" for c in BATCH_COLUMNS if r[c] is None}
        found |= {f"length:{c}" for c in TEXT if len((r[c] or "").rstrip(" ")) > 20}
        if r["status"] not in (None, "confirmed", "cancelled", "completed"):
            found.add("allowed:status")
        if r["revenue"] is not None and r["revenue"] < 0:
            found.add("range:revenue")
        if r["check_in_date"] and r["check_out_date"] and r["check_out_date"] <= r["check_in_date"]:
            found.add("stay_dates")
        if r["property_id"] is not None and r["property_id"] not in properties:
            found.add("reference:property_id")
        if r["customer_id"] is not None and r["customer_id"] not in customers:
            found.add("reference:customer_id")
        if r["booking_id"] is not None and len(said[r["booking_id"]]) > 1:
            found.add("conflict")
        out.append(sorted(found))
    return out


def _repaired(r):
    r = r | {c: r[c] and r[c].strip(" ") for c in TEXT}
    status = r["status"] and r["status"].lower()
    return r | {"status": "cancelled" if status == "canceled" else status}


@pytest.mark.parametrize("name", ["odd", "sf001"])
def test_replay_judges_repaired_rows_beside_the_accepted(spark, request, name):
    folder = request.getfixturevalue(name)
    properties = {r.property_id for r in read_table(spark, folder, "lodgings").collect()}
    customers = {r.customer_id for r in read_table(spark, folder, "customers").collect()}
    batches = defaultdict(list)
    for r in read_table(spark, folder, "booking_updates").collect():
        batches[r.batch_id].append(r.asDict())
    want = Counter()
    for batch, rows in batches.items():
        before = _reasons(rows, properties, customers)
        again = [_repaired(r) if held else r for r, held in zip(rows, before, strict=True)]
        for r, held, left in zip(again, before, _reasons(again, properties, customers), strict=True):
            if held:
                want[batch, r["booking_id"], r["status"], tuple(held), tuple(left), not left] += 1
    got = jobs.replay_quarantined_rows(spark, folder).collect()
    assert Counter((*r[:3], tuple(r[3]), tuple(r[4]), r[5]) for r in got) == want
    assert any(k[5] for k in want) and not all(k[5] for k in want)


@pytest.fixture
def store(spark):
    store = loads.BookingStore(spark, new_work_dir(spark, "replay-test"))
    loads.write_bookings_table(seed.bookings(spark), store.bookings)
    return store


def _staged(spark):
    """Two made-up batches from one stored booking: misspelt rows, a row beyond repair, and sound ones."""
    base = {c: v for c, v in seed.bookings(spark).where("status = 'completed'").orderBy("booking_id").first().asDict().items() if c in BATCH_COLUMNS}
    rows = [("U1", base | {"booking_id": "N1"}), ("U1", base | {"booking_id": " N2 ", "status": "Completed "}),
            ("U1", base | {"booking_id": "N3", "status": "lost"}), ("U2", base | {"booking_id": "N4", "status": "CANCELED"})]
    return (spark.createDataFrame([(b, *(r[c] for c in BATCH_COLUMNS)) for b, r in rows], f"batch_id string, {BATCH_DDL}")
            .withColumn("sent_at", F.lit("2026-01-01 00:00:00").cast("timestamp")))


def _new_ids(store):
    return sorted((r.booking_id, r.status) for r in store.read_bookings().where("booking_id like 'N%'").collect())


def test_released_rows_are_loaded_once(spark, store):
    parts = _staged(spark), seed.lodgings(spark), seed.customers(spark)
    loads.quarantine_batches(store, *parts)
    assert _new_ids(store) == [("N1", "completed")]
    first = loads.replay_quarantined(store, *parts)
    assert sorted((r.booking_id, r.released) for r in first.collect()) == [("N2", True), ("N3", False), ("N4", True)]
    loaded = [("N1", "completed"), ("N2", "completed"), ("N4", "cancelled")]
    assert _new_ids(store) == loaded
    batches = store.read_log().count()
    second = loads.replay_quarantined(store, *parts)
    assert [(r.booking_id, r.reasons_after, r.released) for r in second.collect()] == [("N3", ["allowed:status"], False)]
    assert _new_ids(store) == loaded and store.read_log().count() == batches
    held = {r.booking_id: r for r in store.read_quarantine().collect()}
    assert sorted(held) == ["N2", "N3", "N4"] and [k for k, r in held.items() if r.released_at is None] == ["N3"]
    loads.quarantine_batches(store, *parts)  # a repeated run holds back nothing that was released
    assert loads.replay_quarantined(store, *parts).where("released").isEmpty()


def test_a_stopped_replay_is_finished_by_the_next(spark, store, monkeypatch):
    parts = _staged(spark), seed.lodgings(spark), seed.customers(spark)
    loads.quarantine_batches(store, *parts)
    with monkeypatch.context() as broken:
        broken.setattr(loads, "_write_quarantine", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            loads.replay_quarantined(store, *parts)
    batches = store.read_log().count()
    assert [r.booking_id for r in loads.replay_quarantined(store, *parts).collect()] == ["N3"]
    assert store.read_log().count() == batches and len(_new_ids(store)) == 3
