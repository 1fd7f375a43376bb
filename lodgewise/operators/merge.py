"""Idempotent inserts: add rows whose key the target does not hold yet.

Existing keys are never touched.  Of rows repeating one new key, one is kept:
the first by ``order`` when given, else the smallest row, so a rerun picks the
same one.  Picking is a per-key partial aggregate (``min_by`` / ``min`` of a
struct), so a key repeated many times costs one row per task before the
shuffle, never a whole group in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def insert_if_absent(target: DataFrame, rows: DataFrame, key: str, order: str | None = None) -> DataFrame:
    """The rows to append to ``target``: one per key absent from it (NULL keys are dropped)."""
    keyed = rows.where(F.col(key).isNotNull())
    # only stored keys that the rows name are looked at, so a small feed moves few of them
    known = target.select(key).join(keyed.select(key).distinct(), key, "left_semi").distinct()
    fresh = keyed.join(known, key, "left_anti")
    others = [c for c in rows.columns if c != key]
    if order is None:
        picked = F.min(F.struct(*others))
    else:
        picked = F.min_by(F.struct(*others), F.struct(F.col(order), F.struct(*others)))
    return (fresh.groupBy(key).agg(picked.alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in others])
            .select(*rows.columns))
