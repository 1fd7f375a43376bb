"""Finding the rows that a list of keys may name, without moving any row.

Every key sets one of a fixed number of bits, and all tasks get the bits.  A row
whose bit is not set has none of the keys; one whose bit is set may have one, so
an exact join of those rows alone must follow.  More keys than bits leave more
rows to that join and never lose one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 26  # bits, in words of 64; this bounds what each machine holds to some 50 MB


def with_possible_match(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_possible``: false only where ``keys`` don't hold the row's ``key``."""
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS)).alias("_slot")
    words = (keys.where(F.col(key).isNotNull()).select(slot).groupBy(F.shiftright("_slot", 6).alias("_word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(_slot % 64 as int)))").alias("_bits")))
    found = rows.select("*", slot).withColumn("_word", F.shiftright("_slot", 6)).join(F.broadcast(words), "_word", "left")
    bit = F.getbit("_bits", (F.col("_slot") % 64).cast("int"))
    return found.select(*rows.columns, F.coalesce(bit == 1, F.lit(False)).alias("_possible"))
