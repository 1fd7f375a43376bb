"""Landed CSV lines: parsing, typing, file-level quality and loading, against plain-Python models."""

import datetime as dt
import re
from decimal import Decimal, InvalidOperation


import bruteforce
from lodgewise import jobs
from lodgewise.plans import loads
from lodgewise.session import new_work_dir
from lodgewise.sources.tables import read_table

COLS = bruteforce.COLS


def py_fields(line):
    """Character-by-character CSV split: quoted fields may hold commas and doubled quotes."""
    if line.endswith("\r"):
        line = line[:-1]
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"' and j + 1 < n and line[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif line[j] == '"':
                    break
                else:
                    buf.append(line[j])
                    j += 1
            out.append("".join(buf))
            i = j + 1
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            out.append(line[i:k] if k > i else None)
            i = k
        if i >= n:
            return out
        i += 1  # the comma
        if i == n:
            out.append(None)
            return out


def py_date(t):
    if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def py_revenue(t):
    if t is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"))
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal("1e10") else None


def py_row(line):
    f = py_fields(line)
    raw = [f[i] if i < len(f) else None for i in range(8)]
    typed = raw[:3] + [py_date(raw[3]), py_date(raw[4]), py_date(raw[5]), raw[6], py_revenue(raw[7])]
    errors = (["fields"] if len(f) != 8 else []) + [
        COLS[i] for i in (3, 4, 5, 7) if raw[i] is not None and typed[i] is None]
    return raw, len(f), typed, errors


# Made-up lines covering quoting, blanks, short and long rows and bad values.
ODD_LINES = [
    'B1,P1,C1,2024-01-01,2024-02-01,2024-02-03,completed,10.00',
    'B2,"P1 ""annex""",C1,2024-01-01,2024-02-01,2024-02-03,"",10.00\r',
    'B3,,C1,2024-01-01,2024-02-30,2024-03-01,completed,"1,219.24"',
    'B4,P1,C1,2024-01-01,2024-02-01,2024-02-03,completed',
    'B5,P1,C1,2024-01-01,2024-02-01,2024-02-03,completed,1.00,EUR',
    'B6,P1,C1,01/18/2025,2024-02-01,20240203,completed,n/a',
    'B7,P1,C1,2024-01-01,2024-02-01,2024-02-03,completed,12.345',
    'B8,P1,C1,2024-01-01,2024-02-01,2024-02-03,completed,12345678901.00',
    'B9,P1,C1,2024-01-01,2024-02-01,2024-02-03,completed,-46.60',
    ',,,,,,,',
    'B10,P1,C1,2024-01-01,2024-02-01,2024-02-03,completed,',
]


def _lines_df(spark, lines):
    rows = [("f.csv", dt.datetime(2025, 1, 1), 1, ",".join(COLS))]
    rows += [("f.csv", dt.datetime(2025, 1, 1), i + 2, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, line_no int, line string")


def test_landed_table_parses_like_a_python_parser(spark, sf001):
    lines = read_table(spark, sf001, "landed_lines")
    got = {(r.file_name, r.line_no): r for r in jobs.cast_booking_rows(spark, sf001).collect()}
    raw = {(r.file_name, r.line_no): r for r in jobs.read_booking_files(spark, sf001).collect()}
    data = [r for r in lines.collect() if r.line_no > 1]
    assert len(got) == len(data)
    for r in data:
        want_raw, count, want_typed, want_errors = py_row(r.line)
        key = (r.file_name, r.line_no)
        assert [raw[key][c] for c in COLS] == want_raw
        assert [got[key][c] for c in COLS] == want_typed
        assert got[key].cast_errors == want_errors


def test_ingest_matches_one_by_one_load(spark, sf001):
    lines = read_table(spark, sf001, "landed_lines").collect()
    files = {}
    for r in lines:
        files.setdefault(r.file_name, {"landed": r.landed_at, "lines": []})["lines"].append(r)
    order = sorted(files, key=lambda f: (files[f]["landed"], f))
    batches, failed = [], {}
    for f in order:
        rows, bad = [], False
        for r in sorted(files[f]["lines"], key=lambda x: x.line_no):
            if r.line_no == 1:
                continue
            _, _, typed, errors = py_row(r.line)
            bad = bad or bool(errors)
            rows.append(dict(zip(COLS, typed)))
        if bad:
            failed[f] = len(rows)
        else:
            batches.append((f, rows))
    stored = [r.asDict() for r in read_table(spark, sf001, "bookings").collect()]
    props = {r.property_id for r in read_table(spark, sf001, "lodgings").collect()}
    custs = {r.customer_id for r in read_table(spark, sf001, "customers").collect()}
    expected, final = bruteforce.load(stored, batches, props, custs)
    expected = set(expected) | {(f, "failed", n, 0, 0) for f, n in failed.items()}

    store = loads.BookingStore(spark, new_work_dir(spark, "test-ingest"))
    loads.write_bookings_table(read_table(spark, sf001, "bookings"), store.bookings)
    got = loads.ingest_files(store, read_table(spark, sf001, "landed_lines"), read_table(spark, sf001, "lodgings"),
                             read_table(spark, sf001, "customers"))
    assert {tuple(r) for r in got.collect()} == expected
    from collections import Counter
    got_rows = Counter(tuple(r[c] for c in COLS) for r in store.read_bookings().collect())
    assert got_rows == Counter(tuple(r[c] for c in COLS) for r in final)
