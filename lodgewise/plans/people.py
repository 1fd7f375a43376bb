"""One person behind several customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewise.functions.columns import is_status
from lodgewise.operators.groups import connected_groups, linked_by_value


def customer_master(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """One row per person with all their customer ids, completed stays and spend.

    Records with the same id, or with the same email apart from case and outer
    spaces, belong to one person, also through chains of records.  A missing or
    blank email links nothing.  The person's smallest id is the master id.
    """
    email = F.nullif(F.lower(F.trim("email")), F.lit(""))
    links = linked_by_value(customers.select("customer_id", email.alias("email")), "customer_id", "email")
    masters = connected_groups(links).select(F.col("member").alias("customer_id"), F.col("first").alias("master_id"))
    stays = (bookings.where(is_status("status", "completed")).groupBy("customer_id")
             .agg(F.count("*").alias("stays"), F.sum("revenue").alias("spend")))
    people = (customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
              .join(masters, "customer_id", "left").join(stays, "customer_id", "left"))
    return people.groupBy(F.coalesce("master_id", "customer_id").alias("master_id")).agg(
        F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
        F.coalesce(F.sum("stays"), F.lit(0)).cast("long").alias("completed_stays"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(22,2)").alias("total_spend"))
