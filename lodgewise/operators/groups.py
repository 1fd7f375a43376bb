"""Groups of records that are connected through shared values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewise.operators.skew import join_lookup
from lodgewise.session import pinned


def linked_by_value(records: DataFrame, record: str, value: str) -> DataFrame:
    """(a, b) links from each record to the smallest record with the same value.

    This star connects the same records as all their pairs would, with one link
    each.  Missing values link nothing.
    """
    pairs = records.select(F.col(record).alias("a"), F.col(value).alias("value")).where(F.col("value").isNotNull()).distinct().transform(pinned)
    least = pairs.groupBy("value").agg(F.min("a").alias("b"))
    return join_lookup(pairs, least, "value").where(F.col("a") != F.col("b")).select("a", "b")


def connected_groups(links: DataFrame) -> DataFrame:
    """(member, first) for every record in ``links`` (a, b): the smallest record that it is connected with, itself included.

    Each round moves the links of a record to its smallest neighbour, first those
    to larger records, then those to smaller ones, until every group is a star
    around its smallest record.  Rounds grow with the logarithm of the longest
    chain, and a record with very many links is spread over tasks.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(F.col("a") != F.col("b")).distinct().transform(pinned)
    before = None
    while True:
        # equal sums over all links mean that the round changed nothing
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).transform(pinned)
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        up = join_lookup(both.where(F.col("b") > F.col("a")), least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct().transform(pinned)
        lowest = up.groupBy("a").agg(F.min("b").alias("least"))
        down = join_lookup(up, lowest, "a")
        links = (down.select("a", F.col("least").alias("b")).unionByName(down.select(F.col("b").alias("a"), F.col("least").alias("b")))
                 .where(F.col("a") != F.col("b")).distinct().transform(pinned))
    return links.select(F.col("a").alias("member"), F.col("b").alias("first")).unionByName(
        links.select(F.col("b").alias("member"), F.col("b").alias("first")).distinct())
