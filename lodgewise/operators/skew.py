"""Joining rows to a lookup table when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is heavy if it holds more than this part of all rows, so there are fewer heavy keys than this.
HEAVY_PART = 1000


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` to the one lookup row of their ``key``.

    Heavy keys are joined where their rows lie, against a broadcast of under
    ``HEAVY_PART`` lookup rows; all others are shuffled by key.  ``rows`` is read
    twice, so it should be a stored table.
    """
    heavy = (rows.groupBy(key).count()
             .where(F.col("count") * HEAVY_PART > F.lit(rows.count())).select(key))
    few = F.broadcast(lookup.join(F.broadcast(heavy), key, "left_semi"))
    rest = rows.join(F.broadcast(heavy), key, "left_anti").join(lookup, key)
    return rows.join(few, key).unionByName(rest)
