"""Run a query's DuckDB SQL over a folder of tables and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "lodgewise" / "plans" / "sql"

TABLES = ("lodgings", "customers", "bookings", "booking_updates", "landed_lines", "load_audit",
          "partner_guests", "partner_bookings")


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def run_duckdb(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, Decimal):
        return ("num", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        return ("num", Decimal(str(v)).normalize() if v != 0 else Decimal(0))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    return (type(v).__name__, v)


def as_bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def compare(spark_df, folder: str, name: str) -> None:
    cols, expected = run_duckdb(folder, sql_for(name))
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    bag_got, bag_exp = as_bag(got), as_bag(expected)
    missing = bag_exp - bag_got
    extra = bag_got - bag_exp
    assert not missing and not extra, (
        f"{name}: {len(got)} rows vs {len(expected)}; missing {list(missing.items())[:3]}; "
        f"extra {list(extra.items())[:3]}")
