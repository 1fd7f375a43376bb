"""Reports on odd tables against plain Python, rows in order."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from lodgewise import jobs
from lodgewise.plans import loads
from lodgewise.session import new_work_dir
from lodgewise.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, odd):
    return {name: read_table(spark, odd, name).collect() for name in ("lodgings", "customers", "bookings")}


def _mean(total, count, places):
    return None if not count else (Decimal(total) / count).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def _sum(values):
    values = [v for v in values if v is not None]
    return sum(values, Decimal(0)) if values else None


def _by(rows, column):
    out = defaultdict(list)
    for r in rows:
        out[r[column]].append(r)
    return out


def _falling(value):
    """Sorts the largest first and missing values before all."""
    return (0, 0) if value is None else (1, -value)


def _last(value):
    return (value is None, value or "")


def _rows(df):
    return list(map(tuple, df.collect()))


def test_property_reports(spark, odd, tables):
    stays = _by((b for b in tables["bookings"] if b.status == "completed"), "property_id")
    earned, dashboard, every = [], [], []
    for p in tables["lodgings"]:
        mine = stays.get(p.property_id, [])
        total, paid = _sum(b.revenue for b in mine), sum(b.revenue is not None for b in mine)
        every.append((p.property_id, p.property_name, p.property_type, p.location, len(mine), total or Decimal(0), _mean(total or 0, paid, 6) or 0))
        if mine:
            nights = sum((b.check_out_date - b.check_in_date).days for b in mine)
            figures = (len(mine), total, _mean(total or 0, paid, 2), _mean(nights, len(mine), 1))
            days = [b.check_in_date for b in mine]
            earned.append((p.property_id, p.property_name, p.location, p.property_type, *figures))
            dashboard.append((p.property_id, p.property_name, p.location, p.property_type, p.star_rating, *figures, min(days), max(days)))
    assert _rows(jobs.property_revenue(spark, odd)) == sorted(earned, key=lambda r: (_falling(r[5]), r[0]))
    assert _rows(jobs.gold_property_revenue(spark, odd)) == sorted(dashboard, key=lambda r: (_falling(r[6]), r[0]))
    assert _rows(jobs.property_revenue_all(spark, odd)) == sorted(every, key=lambda r: (_falling(r[5]), r[0]))
    shown = _rows(jobs.property_dashboard(spark, odd))
    assert [(*r[:5],) for r in shown] == [(r[1], r[2], r[3], r[4], r[5]) for r in sorted(every, key=lambda r: (_falling(r[5]), r[0]))]
    assert len({r[5] for r in shown}) == 1


def test_reports_by_property_name(spark, odd, tables):
    booked = _by(tables["bookings"], "property_id")
    status, risk = defaultdict(list), defaultdict(list)
    for p in tables["lodgings"]:
        for b in booked.get(p.property_id, [None]):
            status[p.property_name, b and b.status].append(b and b.revenue)
            if b and b.status == "confirmed":
                risk[p.property_name].append(b)
    want = [(*k, len(v), _sum(v) or 0) for k, v in status.items()]
    assert _rows(jobs.status_by_property(spark, odd)) == sorted(want, key=lambda r: (_last(r[0]), _last(r[1])))
    want = [(n, len(v), _sum(b.revenue for b in v), min(b.check_in_date for b in v), max(b.check_out_date for b in v)) for n, v in risk.items()]
    assert _rows(jobs.revenue_at_risk(spark, odd)) == sorted(want, key=lambda r: (_falling(r[2]), r[0]))


def test_customer_reports(spark, odd, tables):
    booked, people = _by(tables["bookings"], "customer_id"), defaultdict(list)
    for c in tables["customers"]:
        people[c.customer_id, c.first_name, c.last_name, c.loyalty_tier, c.country] += booked.get(c.customer_id, [])
    history, spends = [], []
    for (i, first, last, tier, country), mine in people.items():
        name = None if first is None or last is None else f"{first} {last}"
        done = [b for b in mine if b.status == "completed"]
        history.append((i, name, country, len(mine), len(done), sum(b.status == "cancelled" for b in mine), _sum(b.revenue for b in mine) or 0))
        if done:
            spends.append((i, name, tier, country, len(done), _sum(b.revenue for b in done), first, last))
    got = _rows(jobs.customer_history(spark, odd))
    assert sorted(got, key=str) == sorted(history, key=str)
    assert [r[6] for r in got] == sorted((r[6] for r in history), reverse=True)
    places = sorted(_falling(r[5]) for r in spends)
    want = [(*r[:6], places.index(_falling(r[5])) + 1, *r[6:]) for r in spends]
    want = [r[:7] for r in sorted(want, key=lambda r: (r[6], r[0], _last(r[7]), _last(r[8]))) if r[6] <= 100]
    assert _rows(jobs.top_customers_top_n(spark, odd)) == want


def test_booking_details(spark, odd, tables):
    names, people = {p.property_id: p.property_name for p in tables["lodgings"]}, _by(tables["customers"], "customer_id")
    want = [(b.booking_id, names[b.property_id], None if None in (c.first_name, c.last_name) else f"{c.first_name} {c.last_name}",
             b.booking_date, b.check_in_date, b.check_out_date, (b.check_out_date - b.check_in_date).days, b.status, b.revenue)
            for b in tables["bookings"] if b.property_id in names for c in people.get(b.customer_id, [])]
    got = _rows(jobs.booking_details(spark, odd))
    assert sorted(got, key=str) == sorted(want, key=str)
    assert [(r[3], r[0]) for r in got] == sorted(((r[3], r[0]) for r in want), key=lambda r: (-r[0].toordinal(), r[1]))


def test_refreshed_kpis_are_stored_and_stamped(spark, odd):
    first = jobs.refresh_property_kpis(spark, odd).collect()
    assert len({r.computed_at for r in first}) == 1 and first[0].computed_at is not None
    store = loads.BookingStore(spark, new_work_dir(spark, "kpi-test"))
    loads.write_bookings_table(read_table(spark, odd, "bookings"), store.bookings)
    again = loads.refresh_property_kpis(store, read_table(spark, odd, "lodgings"), loads.now_utc()).collect()
    assert sorted(map(str, (r[:6] for r in first))) == sorted(map(str, (r[:6] for r in again)))
