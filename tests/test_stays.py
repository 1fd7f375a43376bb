"""Reports over nights, prices and people against plain Python, on whole and on odd tables."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from lodgewise import jobs
from lodgewise.operators.groups import connected_groups
from lodgewise.plans import history, people, stays
from lodgewise.plans.loads import write_bookings_table
from lodgewise.session import new_work_dir
from lodgewise.sources.tables import read_table

CENT = Decimal("0.01")
DAY = dt.timedelta(days=1)


@pytest.fixture(params=["odd", "sf001"])
def folder(request):
    return request.getfixturevalue(request.param)


def _rows(spark, folder, name):
    return read_table(spark, folder, name).collect()


def _cents(value):
    return Decimal(value).quantize(CENT, ROUND_HALF_UP)


def _nights(b):
    return (b.check_out_date - b.check_in_date).days


def _runs(bookings, capacity):
    """Overbooked runs by counting every night of every booking."""
    nights = defaultdict(set)
    for b in bookings:
        if b.status in ("confirmed", "completed") and (capacity.get(b.property_id) or 0) > 0:
            for i in range(_nights(b)):
                nights[b.property_id, b.check_in_date + i * DAY].add(b.booking_id)
    over = {k: len(ids) for k, ids in nights.items() if len(ids) > capacity[k[0]]}
    out = []
    for (p, day), _ in over.items():
        if (p, day - DAY) not in over:
            run = [over[p, day]]
            while (p, day + len(run) * DAY) in over:
                run.append(over[p, day + len(run) * DAY])
            out.append((p, day, day + (len(run) - 1) * DAY, capacity[p], max(run), sum(run) - len(run) * capacity[p]))
    return sorted(out)


def test_overbooked_periods_equal_a_count_night_by_night(spark, folder):
    capacity = {p.property_id: p.capacity for p in _rows(spark, folder, "lodgings")}
    want = _runs(_rows(spark, folder, "bookings"), capacity)
    assert sorted(map(tuple, jobs.overbooked_periods(spark, folder).collect())) == want and want


def test_overbooked_runs_of_repeated_and_touching_stays(spark):
    def stay(n, first, nights, prop="P"):
        return n, prop, dt.date(2024, 1, first), dt.date(2024, 1, first + nights), "completed"
    # made-up stays: B1 twice with an overlap, B2 and B3 swap on the 5th, B4 later
    rows = [stay("B1", 1, 3), stay("B1", 2, 6), stay("B2", 3, 2), stay("B3", 5, 2), stay("B4", 7, 1), stay("B4", 20, 2)]
    bookings = spark.createDataFrame(rows, "booking_id string, property_id string, check_in_date date, check_out_date date, status string")
    lodgings = spark.createDataFrame([("P", 1), ("Q", None)], "property_id string, capacity int")
    assert sorted(map(tuple, stays.overbooked_periods(lodgings, bookings).collect())) == _runs(bookings.collect(), {"P": 1})


def test_revenue_per_night_spreads_every_stay_exactly(spark, folder):
    lodgings = {p.property_id: p for p in _rows(spark, folder, "lodgings")}
    sold, earned = Counter(), Counter()
    for b in _rows(spark, folder, "bookings"):
        if b.status != "completed" or _nights(b) <= 0 or b.property_id not in lodgings:
            continue
        by_month = Counter(f"{b.check_in_date + i * DAY:%Y-%m}" for i in range(_nights(b)))
        done, paid = 0, Decimal(0)
        for month, n in sorted(by_month.items()):
            done += n
            upto = _cents((b.revenue or Decimal(0)) * done / _nights(b))
            sold[b.property_id, month] += n
            earned[b.property_id, month] += upto - paid
            paid = upto
        assert paid == (b.revenue or 0)
    want = []
    for (p, month), n in sold.items():
        year, m = map(int, month.split("-"))
        days = (dt.date(year + m // 12, m % 12 + 1, 1) - dt.date(year, m, 1)).days
        room = days * lodgings[p].capacity if (lodgings[p].capacity or 0) > 0 else None
        want.append((p, month, n, earned[p, month], room, room and _cents(earned[p, month] / room)))
    got = jobs.revenue_per_available_night(spark, folder).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str) and want


def test_price_anomalies_use_the_exact_median(spark, folder):
    priced = [(b, _cents(b.revenue / _nights(b))) for b in _rows(spark, folder, "bookings")
              if b.status == "completed" and _nights(b) > 0 and b.revenue is not None and b.revenue >= 0]
    prices = defaultdict(list)
    for b, price in priced:
        prices[b.property_id].append(price)
    median = {p: sorted(values)[(len(values) - 1) // 2] for p, values in prices.items()}
    want = [(b.booking_id, b.property_id, b.revenue, price, median[b.property_id]) for b, price in priced
            if price > 5 * median[b.property_id] or median[b.property_id] > 5 * price]
    assert Counter(map(tuple, jobs.price_anomalies(spark, folder).collect())) == Counter(want) and want


def test_medians_of_wide_values(spark):
    values = {"a": [0], "b": [0, 10**12 - 1], "c": [5, 5, 7, 10**8, 10**8 + 3, 10**11], "d": list(range(0, 10**9, 10**7))}
    counts = spark.createDataFrame([(k, v, n) for k, vs in values.items() for v, n in Counter(vs).items()], "k string, v long, n long")
    got = dict(map(tuple, stays.exact_medians(counts, "k", "v").collect()))
    assert got == {k: sorted(vs)[(len(vs) - 1) // 2] for k, vs in values.items()}


def test_year_on_year(spark, folder):
    names = {p.property_id: p.property_name for p in _rows(spark, folder, "lodgings")}
    sums = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0)])
    for b in _rows(spark, folder, "bookings"):
        if b.status == "completed" and b.property_id in names and b.check_in_date.year in (2024, 2025) and b.check_in_date.month in (7, 8, 9):
            at = 2 * (b.check_in_date.year == 2024)
            sums[b.property_id][at] += 1
            sums[b.property_id][at + 1] += b.revenue or 0
    want = sorted((p, names[p], *v, v[1] - v[3], _cents(100 * (v[1] - v[3]) / v[3]) if v[3] > 0 else None) for p, v in sums.items())
    assert sorted(map(tuple, jobs.revenue_year_on_year(spark, folder).collect())) == want and want


def test_year_on_year_reads_only_the_months_it_needs(spark, sf0001):
    path = new_work_dir(spark, "by-month")
    write_bookings_table(read_table(spark, sf0001, "bookings"), path)
    lodgings, stored = read_table(spark, sf0001, "lodgings"), spark.read.parquet(path)
    report = stays.revenue_year_on_year(lodgings, stored, dt.date(2025, 7, 1), dt.date(2025, 9, 30))
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = report._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "2025-07" in filters and "2024-09" in filters
    assert Counter(map(tuple, report.collect())) == Counter(map(tuple, jobs.revenue_year_on_year(spark, sf0001).collect()))
    assert stays._year_before(dt.date(2024, 2, 29)) == dt.date(2023, 2, 28)


def _people(customers):
    """Ids of each person, by merging sets until none share an id or email."""
    groups = []
    for c in customers:
        email = (c.email or "").strip(" ").lower()
        mine = {("id", c.customer_id)} | ({("mail", email)} if email else set())
        same = [g for g in groups if g & mine]
        groups = [g for g in groups if not g & mine] + [mine.union(*same)]
    return [sorted(v for kind, v in g if kind == "id") for g in groups]


def test_customer_master(spark, odd, sf0001):
    for folder in (odd, sf0001):
        spend, count = Counter(), Counter()
        for b in _rows(spark, folder, "bookings"):
            if b.status == "completed":
                spend[b.customer_id] += b.revenue or 0
                count[b.customer_id] += 1
        want = sorted((ids[0], ids, sum(count[i] for i in ids), Decimal(sum(spend[i] for i in ids)))
                      for ids in _people(_rows(spark, folder, "customers")))
        assert sorted(map(tuple, jobs.customer_master(spark, folder).collect())) == want


def test_people_over_chains_and_common_emails(spark):
    # made-up customers: a chain by id and email, a very common address, and blank ones
    rows = [("c1", "a@x"), ("c1", "b@x"), ("c2", " B@x "), ("c2", "c@x"), ("c0", "C@X")]
    rows += [(f"k{i:03}", "desk@hotel") for i in range(300)] + [("n1", None), ("n2", " "), ("n3", "")]
    customers = spark.createDataFrame(rows, "customer_id string, email string").repartition(5)
    bookings = spark.createDataFrame([("k007", "completed", None), ("zz", "completed", Decimal(1))],
                                     "customer_id string, status string, revenue decimal(12,2)")
    got = {r.master_id: r for r in people.customer_master(customers, bookings).collect()}
    assert {k: len(r.customer_ids) for k, r in got.items()} == {"c0": 3, "k000": 300, "n1": 1, "n2": 1, "n3": 1}
    assert (got["k000"].completed_stays, got["k000"].total_spend) == (1, 0)


def test_groups_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501)], "a long, b long")
    got = dict(map(tuple, connected_groups(links).collect()))
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def _low(*values):
    """A sort key with missing values first."""
    return tuple((v is not None, v) for v in values)


def test_change_history(spark, folder):
    reports = defaultdict(dict)
    feeds = [(r.loaded_at, r) for r in _rows(spark, folder, "load_audit")] + [(r.sent_at, r) for r in _rows(spark, folder, "booking_updates")]
    for at, r in feeds:
        if r.booking_id is not None:
            reports[r.booking_id].setdefault(at, []).append((r.batch_id, r.status, r.revenue))
    want = []
    for booking, times in reports.items():
        versions = []
        for at in sorted(times):
            _, *said = max(times[at], key=lambda v: _low(*v))
            if versions and versions[-1][0] == said:
                versions[-1][2] += 1
            else:
                versions.append([said, at, 1])
        ends = [v[1] for v in versions[1:]] + [None]
        want += [(booking, i + 1, *said, at, end, n) for i, ((said, at, n), end) in enumerate(zip(versions, ends, strict=True))]
    assert Counter(map(tuple, jobs.booking_change_history(spark, folder).collect())) == Counter(want)
    assert any(w[1] > 1 for w in want) and any(w[6] > 1 for w in want)


def test_reconcile_audit(spark, folder):
    last, held = {}, defaultdict(list)
    for r in _rows(spark, folder, "load_audit"):
        key = _low(r.loaded_at, r.batch_id, r.status, r.revenue)
        if r.booking_id is not None and (r.booking_id not in last or key > last[r.booking_id][0]):
            last[r.booking_id] = key, (r.batch_id, r.status, r.revenue)
    for b in _rows(spark, folder, "bookings"):
        held[b.booking_id].append((b.status, b.revenue))
    want = [(i, "differs" if held[i] else "missing", *said) for i, (_, said) in last.items() if said[1:] not in held[i]]
    assert sorted(map(tuple, jobs.reconcile_audit(spark, folder).collect()), key=str) == sorted(want, key=str) and want


def test_auditing_the_last_row_again_changes_only_the_batch(spark):
    schema = "booking_id string, status string, revenue decimal(12,2), loaded_at timestamp, batch_id string"
    rows = [("B1", None, Decimal(5), dt.datetime(2024, 1, 1), "L1"), ("B2", "completed", None, dt.datetime(2024, 1, 1), "L1")]
    again = [(*rows[0][:3], dt.datetime(2024, 2, 1), "L2")]
    stored = spark.createDataFrame([("B1", "completed", Decimal(5)), ("B2", "completed", None)], "booking_id string, status string, revenue decimal(12,2)")
    one, two = (history.reconcile_audit(spark.createDataFrame(r, schema), stored).collect() for r in (rows, rows + again))
    assert [tuple(r) for r in one] == [("B1", "differs", "L1", None, Decimal(5))]
    assert [tuple(r) for r in two] == [("B1", "differs", "L2", None, Decimal(5))]
