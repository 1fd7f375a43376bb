"""Reports against independent DuckDB SQL, on clean and on odd (nulls, repeats) tables."""

import pytest

from lodgewise import jobs
from lodgewise.plans import reports
from oracle import compare

REPORTS = [
    "status_by_property_booked_only", "monthly_revenue", "gold_monthly_revenue",
    "gold_executive_summary", "revenue_by_status", "partner_property_revenue_all", "partner_customer_history",
    "partner_booking_details", "partner_revenue_by_status", "occupancy_by_month", "booking_lead_time",
    "loyalty_revenue", "repeat_guests", "late_batches", "load_history",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, name):
    compare(getattr(jobs, name)(spark, sf001), sf001, name)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_odd_tables(spark, odd, name):
    compare(getattr(jobs, name)(spark, odd), odd, name)


def test_occupancy_splits_stays_over_months(spark, odd):
    import datetime as dt
    from collections import defaultdict
    from lodgewise.sources.tables import read_table
    lod = {r.property_id: r for r in read_table(spark, odd, "lodgings").collect()}
    nights, stays = defaultdict(int), defaultdict(set)
    for i, b in enumerate(read_table(spark, odd, "bookings").collect()):
        if b.status != "completed" or b.property_id not in lod or b.check_out_date <= b.check_in_date:
            continue
        day = b.check_in_date
        while day < b.check_out_date:
            key = (b.property_id, day.strftime("%Y-%m"))
            nights[key] += 1
            stays[key].add(i)
            day += dt.timedelta(days=1)
    got = {(r.property_id, r.month): r for r in jobs.occupancy_by_month(spark, odd).collect()}
    assert set(got) == set(nights)
    for key, r in got.items():
        assert (r.nights_sold, r.stays) == (nights[key], len(stays[key]))
    some = next(iter(got.values()))
    y, m = map(int, some.month.split("-"))
    days = ((dt.date(y + m // 12, m % 12 + 1, 1)) - dt.date(y, m, 1)).days
    cap = lod[some.property_id].capacity
    assert some.capacity_nights == (cap * days if cap and cap > 0 else None)


def test_top_customers_view_ranks_like_the_report(spark, odd):
    from collections import Counter
    jobs.publish_gold_views(spark, odd)
    view = spark.table("gold.vw_top_customers")
    report = jobs.gold_top_customers(spark, odd)
    assert view.columns == report.columns
    rows = [tuple(r) for r in view.collect()]
    assert Counter(rows) == Counter(tuple(r) for r in report.collect())
    spends = [r[5] for r in rows]
    assert any(s is None for s in spends)
    for r in rows:
        larger = sum(1 for s in spends if r[5] is not None and (s is None or s > r[5]))
        assert r[6] == 1 + larger


def test_spend_bands_keep_the_order_of_spends(spark):
    from decimal import Decimal
    # made-up spends around powers of ten, signs, ties and a NULL, one customer each
    values = ["999.99", "1000.00", "1000.01", "999.99", "-999.99", "-1000.00", "-1000.01", "0.00", "-0.50",
              "0.49", "99999999999999999999.99", "-99999999999999999999.99", "12345.67", "12399.99",
              "12400.00", "-12400.00", "-12399.99", "100", "99.99", None]
    customers = [(f"C{i}", "A", "B", "gold", "FR") for i in range(len(values))]
    bookings = [(f"C{i}", "completed", None if v is None else Decimal(v)) for i, v in enumerate(values)]
    rows = reports.gold_top_customers(
        spark.createDataFrame(customers, "customer_id string, first_name string, last_name string, loyalty_tier string, country string"),
        spark.createDataFrame(bookings, "customer_id string, status string, revenue decimal(22,2)"))
    got = {r.customer_id: r.spend_rank for r in rows.collect()}
    spends = [None if v is None else Decimal(v) for v in values]
    for i, v in enumerate(spends):
        larger = sum(1 for s in spends if v is not None and (s is None or s > v))
        assert got[f"C{i}"] == 1 + larger, (values[i], got[f"C{i}"])


def test_lead_time_percentiles_are_nearest_rank(spark, odd):
    import math
    from collections import defaultdict
    from lodgewise.sources.tables import read_table
    types = {r.property_id: (r.property_type or "").strip().lower() if r.property_type is not None else None
             for r in read_table(spark, odd, "lodgings").collect()}
    leads = defaultdict(list)
    for b in read_table(spark, odd, "bookings").collect():
        if (b.status in ("completed", "cancelled") and b.property_id in types and b.booking_date
                and b.check_in_date):
            key = (types[b.property_id], b.check_in_date.strftime("%Y-%m"), b.status)
            leads[key].append((b.check_in_date - b.booking_date).days)
    got = {(r.property_type, r.month, r.status): r for r in jobs.booking_lead_time(spark, odd).collect()}
    assert set(got) == set(leads)
    for key, values in leads.items():
        values.sort()
        r = got[key]
        rank = lambda q: values[math.ceil(q * len(values)) - 1]
        assert (r.bookings, r.min_lead_days, r.max_lead_days) == (len(values), values[0], values[-1])
        assert (r.median_lead_days, r.p90_lead_days) == (rank(0.5), rank(0.9)), key


def test_top_n_keeps_ties_and_ranks_missing_spends_first(spark):
    spends = [None, None, "9.00", "7.00", "7.00", "7.00", "5.00", "1.00"]
    ids = [f"C{i}" for i in range(len(spends))]
    customers = spark.createDataFrame([(i, "Ann", i, "gold", "NO") for i in ids],
                                      "customer_id string, first_name string, last_name string, loyalty_tier string, country string")
    bookings = (spark.createDataFrame([*zip(ids, spends, strict=True)], "customer_id string, revenue string")
                .selectExpr("customer_id", "cast(revenue AS decimal(12,2)) AS revenue", "'completed' AS status"))

    def ranked(n: int) -> list[tuple]:
        return [(r["customer_id"], r["spend_rank"]) for r in reports.top_customers_top_n(customers, bookings, n).collect()]

    every = [*zip(ids, (1, 1, 3, 4, 4, 4, 7, 8), strict=True)]
    for n in range(1, 9):
        assert ranked(n) == [row for row in every if row[1] <= n]
