"""What the source reported about each booking over time, and whether the stored table agrees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def booking_change_history(audit: DataFrame, updates: DataFrame) -> DataFrame:
    """Versions of each booking's status and revenue as the source sent them.

    Loads overwrite these values in the stored table; here every change stays
    visible, with the time from which it held and until when.  Of reports with
    one time the last batch counts.  Reports that repeat the values before them
    belong to the same version; a return to earlier values is a new one.
    """
    reports = (audit.select("booking_id", F.col("loaded_at").alias("at"), "batch_id", "status", "revenue")
               .unionByName(updates.select("booking_id", F.col("sent_at").alias("at"), "batch_id", "status", "revenue"))
               .where(F.col("booking_id").isNotNull()))
    # dealt by booking once: the grouping and the windows below then need no further shuffle
    counted = reports.repartition("booking_id").groupBy("booking_id", "at").agg(
        F.max(F.struct("batch_id", "status", "revenue")).alias("last"))
    by_time = Window.partitionBy("booking_id").orderBy("at")
    said = F.struct("last.status", "last.revenue")
    changed = counted.select(
        "booking_id", "at", "last.status", "last.revenue", F.row_number().over(by_time).alias("place"),
        F.count("*").over(Window.partitionBy("booking_id")).alias("places"),
        (~said.eqNullSafe(F.lag(said).over(by_time))).alias("changed")).where("changed")
    return changed.select(
        "booking_id", F.row_number().over(by_time).alias("version"), "status", "revenue", F.col("at").alias("valid_from"),
        F.lead("at").over(by_time).alias("valid_to"),
        (F.coalesce(F.lead("place").over(by_time), F.col("places") + 1) - F.col("place")).cast("long").alias("reports"))


def booking_pace(audit: DataFrame, updates: DataFrame) -> DataFrame:
    """Bookings and revenue on the books per stay month, as known at the end of every month.

    A booking counts in the state that its last report up to then gave it, if
    that is confirmed or completed and has a check-in date.  Each state adds to
    its stay month when it is reported and is taken off when the next one
    replaces it, so states aren't repeated for the months that they last.
    """
    columns = ("batch_id", "status", "revenue", "check_in_date")
    reports = (audit.select("booking_id", F.col("loaded_at").alias("at"), *columns)
               .unionByName(updates.select("booking_id", F.col("sent_at").alias("at"), *columns))
               .where(F.col("booking_id").isNotNull()))
    # of the reports of one month only the last is ever seen at a month's end
    monthly = reports.groupBy("booking_id", F.trunc("at", "month").alias("month")).agg(F.max(F.struct("at", *columns)).alias("last"))
    states = monthly.select(
        "month", F.lead("month").over(Window.partitionBy("booking_id").orderBy("month")).alias("replaced"),
        F.date_format("last.check_in_date", "yyyy-MM").alias("stay_month"), "last.status",
        F.coalesce("last.revenue", F.lit(0)).cast("decimal(12,2)").alias("revenue"),
    ).where(F.col("status").isin("confirmed", "completed") & F.col("stay_month").isNotNull())
    moves = states.select("stay_month", F.explode(F.array(
        F.struct("month", F.lit(1).alias("n"), "revenue"),
        F.struct(F.col("replaced").alias("month"), F.lit(-1).alias("n"), (-F.col("revenue")).cast("decimal(12,2)").alias("revenue")),
    )).alias("move")).select("stay_month", "move.*").where(F.col("month").isNotNull())
    summed = moves.groupBy("stay_month", "month").agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue"))
    end = reports.agg(F.trunc(F.max("at"), "month").alias("end")).first()["end"]
    by_month = Window.partitionBy("stay_month").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(end).cast("date"))
    books = summed.select("stay_month", "month", until.alias("until"), F.sum("n").over(by_month).alias("bookings"),
                          F.sum("revenue").over(by_month).cast("decimal(22,2)").alias("revenue")).where(F.col("bookings") > 0)
    return books.select(F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("as_of"), "stay_month", "bookings", "revenue"
                        ).select(F.date_format("as_of", "yyyy-MM").alias("as_of_month"), "stay_month", "bookings", "revenue")


def reconcile_audit(audit: DataFrame, bookings: DataFrame) -> DataFrame:
    """Bookings whose last audited status and revenue the stored table doesn't hold.

    ``finding`` is ``missing`` if the booking isn't stored, and ``differs`` if no
    stored row of it has both values.  Missing values equal each other.
    """
    last = (audit.where(F.col("booking_id").isNotNull()).groupBy("booking_id")
            .agg(F.max(F.struct("loaded_at", "batch_id", "status", "revenue")).alias("last")))
    stored = bookings.select("booking_id", F.struct("status", "revenue").alias("held"))
    compared = last.join(stored, "booking_id", "left").groupBy("booking_id").agg(
        F.first("last").alias("last"), F.count("held").alias("rows"),
        F.bool_or(F.col("held").eqNullSafe(F.struct("last.status", "last.revenue"))).alias("agrees"))
    return compared.where(~F.col("agrees")).select(
        "booking_id", F.when(F.col("rows") == 0, "missing").otherwise("differs").alias("finding"),
        "last.batch_id", "last.status", "last.revenue")
