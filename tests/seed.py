"""A small seed scenario built in the test: 8 customers, 5 properties, 14 bookings.

Names, emails and locations are made up for the test.
"""

import datetime as dt
from decimal import Decimal

from lodgewise.schemas import BATCH_DDL, BOOKINGS, CUSTOMERS, LODGINGS

TIERS = ["gold", "silver", "bronze", "platinum", "none", "gold", "silver", "bronze"]
COUNTRIES = ["US", "US", "IT", "FR", "MX", "GB", "JP", "BR"]
TYPES = ["hotel", "b&b", "vacation_rental", "hostel", "resort"]
CAPACITIES = [200, 12, 6, 80, 150]
RATINGS = ["5.0", "4.0", "4.5", "3.0", "4.5"]

# id, property, customer, booked (mm-dd), check-in (mm-dd), nights, status, revenue; all in 2024
BOOKINGS_ROWS = [
    ("B001", "P001", "C001", "01-05", "01-15", 5, "completed", 1250),
    ("B002", "P001", "C002", "01-10", "02-01", 4, "completed", 980),
    ("B003", "P002", "C003", "01-12", "02-10", 4, "completed", 560),
    ("B004", "P003", "C004", "01-20", "02-20", 5, "completed", 1800),
    ("B005", "P004", "C005", "02-01", "03-01", 3, "completed", 210),
    ("B006", "P005", "C006", "02-15", "03-10", 7, "completed", 2100),
    ("B007", "P001", "C007", "02-20", "03-15", 5, "completed", 1350),
    ("B008", "P002", "C008", "03-01", "04-01", 2, "completed", 280),
    ("B009", "P001", "C001", "03-10", "05-01", 6, "confirmed", 1500),
    ("B010", "P003", "C002", "03-15", "05-15", 7, "confirmed", 2100),
    ("B011", "P005", "C004", "03-20", "06-01", 7, "confirmed", 2450),
    ("B012", "P002", "C005", "01-25", "03-05", 3, "cancelled", 0),
    ("B013", "P004", "C006", "02-05", "04-10", 2, "cancelled", 0),
    ("B014", "P001", "C003", "02-28", "04-20", 5, "cancelled", 0),
]

SAMPLE_BATCH = [
    ("B009", "P001", "C001", "03-10", "05-01", 6, "completed", 1500),
    ("B012", "P002", "C005", "01-25", "03-05", 3, "cancelled", 0),
    ("B015", "P005", "C007", "04-01", "06-10", 5, "confirmed", 1750),
    ("B016", "P003", "C008", "04-02", "07-01", 6, "confirmed", 2200),
]

STAMP = dt.datetime(2024, 1, 1)


def day(mmdd: str) -> dt.date:
    return dt.date.fromisoformat(f"2024-{mmdd}")


def booking_tuple(row):
    bid, pid, cid, booked, check_in, n, status, revenue = row
    start = day(check_in)
    return (bid, pid, cid, day(booked), start, start + dt.timedelta(days=n), status, Decimal(revenue).quantize(Decimal("0.01")))


def customers(spark):
    rows = [(f"C{i:03d}", f"First{i}", f"Last{i}", f"guest{i}@example.test", None, COUNTRIES[i - 1],
             TIERS[i - 1], STAMP) for i in range(1, 9)]
    return spark.createDataFrame(rows, CUSTOMERS.ddl())


def lodgings(spark):
    rows = [(f"P{i:03d}", f"Property {i}", f"Town {i}", TYPES[i - 1], CAPACITIES[i - 1],
             Decimal(RATINGS[i - 1]), True, STAMP) for i in range(1, 6)]
    return spark.createDataFrame(rows, LODGINGS.ddl())


def bookings(spark):
    rows = [booking_tuple(r) + (STAMP, STAMP) for r in BOOKINGS_ROWS]
    return spark.createDataFrame(rows, BOOKINGS.ddl())


def batch(spark, batch_id: str, sent_at: dt.datetime, rows=SAMPLE_BATCH):
    data = [(batch_id, sent_at) + booking_tuple(r) for r in rows]
    return spark.createDataFrame(data, "batch_id string, sent_at timestamp, " + BATCH_DDL)
