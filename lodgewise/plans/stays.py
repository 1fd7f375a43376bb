"""Reports that look at the nights of stays: overbooking, prices and revenue over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgewise.functions.columns import exact_mean, is_status, month_text, nights, sum_where
from lodgewise.operators.skew import join_lookup
from lodgewise.session import pinned

FAR_OFF = 5               # a price is an anomaly this many times above or below the usual one
PRICE_STEPS = 10_000      # price ranges per property that a median is narrowed down with at once
PRICE_ROUNDS = 3          # steps ** rounds covers every price of twelve digits in cents


def _stays(bookings: DataFrame, *statuses: str) -> DataFrame:
    """Bookings in one of the states with at least one night."""
    return bookings.where(F.coalesce(F.col("status").isin(*statuses), F.lit(False)) & (nights() > 0))


def overbooked_periods(lodgings: DataFrame, bookings: DataFrame) -> DataFrame:
    """Unbroken runs of nights in which a property has more bookings than its capacity.

    A booking takes its property from check-in to the night before check-out;
    rows that repeat a booking take each night once.  Stays aren't opened up into
    nights: arrivals and departures are summed per property and day, and their
    running sum is the number of bookings until the next such day.
    """
    rooms = lodgings.where(F.col("capacity") > 0).select("property_id", "capacity")
    earlier = (Window.partitionBy("property_id", "booking_id").orderBy("check_in_date", "check_out_date")
               .rowsBetween(Window.unboundedPreceding, -1))
    # nights that an earlier row of the same booking covers are cut off
    free = F.greatest("check_in_date", F.max("check_out_date").over(earlier))
    own = (_stays(bookings, "confirmed", "completed").select("property_id", free.alias("arrival"), F.col("check_out_date").alias("departure"))
           .where(F.col("arrival") < F.col("departure")))
    moves = own.select("property_id", F.explode(F.array(
        F.struct(F.col("arrival").alias("day"), F.lit(1).alias("change")),
        F.struct(F.col("departure").alias("day"), F.lit(-1).alias("change")))).alias("move"))
    days = moves.groupBy("property_id", F.col("move.day").alias("day")).agg(F.sum("move.change").alias("change")).where("change <> 0")
    by_day = Window.partitionBy("property_id").orderBy("day")  # at most one row per day of the calendar
    levels = days.join(rooms, "property_id").select(
        "property_id", "capacity", "day", F.sum("change").over(by_day).alias("booked"), F.lead("day").over(by_day).alias("until"))
    over = F.col("booked") > F.col("capacity")
    starts = over & ~F.coalesce(F.lag(over).over(by_day), F.lit(False))
    runs = (levels.select("*", over.alias("over"), starts.cast("int").alias("starts"))
            .withColumn("run", F.sum("starts").over(by_day)).where("over"))
    return runs.groupBy("property_id", "capacity", "run").agg(
        F.min("day").alias("first_night"), F.date_sub(F.max("until"), 1).alias("last_night"),
        F.max("booked").cast("long").alias("peak_bookings"),
        F.sum((F.col("booked") - F.col("capacity")) * F.datediff("until", "day")).cast("long").alias("excess_nights"),
    ).select("property_id", "first_night", "last_night", "capacity", "peak_bookings", "excess_nights")


def revenue_per_available_night(lodgings: DataFrame, bookings: DataFrame) -> DataFrame:
    """Completed revenue per property and month, and per night that the property could sell.

    A stay's revenue is spread over its nights.  Each month gets the rounded
    revenue up to its end less that up to the end of the month before, so the
    shares of a stay add up to its revenue exactly.
    """
    month = F.col("month")
    begins, ends = F.trunc("check_in_date", "month"), F.trunc(F.date_sub("check_out_date", 1), "month")
    months = _stays(bookings, "completed").select(
        "property_id", "check_in_date", "check_out_date", F.coalesce("revenue", F.lit(0)).alias("revenue"),
        F.explode(F.sequence(begins, ends, F.expr("interval 1 month"))).alias("month"))
    before = F.greatest(F.datediff(month, "check_in_date"), F.lit(0))
    until = F.datediff(F.least(F.add_months(month, 1), "check_out_date"), "check_in_date")

    def earned(by: Column) -> Column:
        return exact_mean(F.col("revenue") * by.cast("decimal(7,0)"), nights(), 2)

    totals = months.groupBy("property_id", "month").agg(
        F.sum(until - before).cast("long").alias("nights_sold"), F.sum(earned(until) - earned(before)).cast("decimal(22,2)").alias("revenue"))
    capacity = F.when(F.col("capacity") > 0, F.col("capacity").cast("long")) * F.dayofmonth(F.last_day("month"))
    return totals.join(lodgings.select("property_id", "capacity"), "property_id").select(
        "property_id", month_text("month").alias("stay_month"), "nights_sold", "revenue", capacity.alias("capacity_nights"),
        exact_mean("revenue", capacity, 2).alias("revenue_per_available_night"))


def exact_medians(counts: DataFrame, key: str, value: str) -> DataFrame:
    """(key, median) of whole numbers from 0 below ``PRICE_STEPS ** PRICE_ROUNDS``, counted in ``n`` per (key, value).

    The median is the lower of two middle values.  Values are counted per range,
    the range that holds the middle is split again, and so on down to one value.
    So no task holds more than ``PRICE_STEPS`` ranges of a key, however many rows it has.
    """
    found = counts.groupBy(key).agg(((F.sum("n") + 1) / 2).cast("long").alias("rank")).withColumn("range", F.lit(0).cast("long"))
    for r in range(PRICE_ROUNDS - 1, -1, -1):
        width = PRICE_STEPS ** r
        part = counts.select(key, "n", F.floor(F.col(value) / F.lit(width)).alias("part"))
        ranges = part.groupBy(key, "part").agg(F.sum("n").alias("n")).withColumn("range", F.floor(F.col("part") / PRICE_STEPS))
        upto = F.sum("n").over(Window.partitionBy(key).orderBy("part"))
        found = (ranges.join(found, [key, "range"]).withColumn("upto", upto)
                 .where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank")))
                 .select(key, (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"), F.col("part").alias("range")))
    return found.select(key, F.col("range").alias("median"))


def price_anomalies(bookings: DataFrame) -> DataFrame:
    """Completed bookings whose price per night is over five times, or under a fifth of, their property's median."""
    priced = _stays(bookings, "completed").where(F.col("revenue") >= 0).select(
        "booking_id", "property_id", "revenue", exact_mean("revenue", nights(), 2).cast("decimal(12,2)").alias("nightly_price")).transform(pinned)
    counts = priced.groupBy("property_id", (F.col("nightly_price") * 100).cast("long").alias("cents")).agg(F.count("*").alias("n")).transform(pinned)
    medians = exact_medians(counts, "property_id", "cents").select(
        "property_id", (F.col("median").cast("decimal(14,0)") / 100).cast("decimal(12,2)").alias("median_price"))
    price, usual = F.col("nightly_price"), F.col("median_price")
    return (join_lookup(priced, medians, "property_id").where((price > FAR_OFF * usual) | (usual > FAR_OFF * price))
            .select("booking_id", "property_id", "revenue", "nightly_price", "median_price"))


def _year_before(day: dt.date) -> dt.date:
    """The same calendar date a year earlier; the last of February for a leap day."""
    return dt.date(day.year - 1, day.month, min(day.day, 28) if day.month == 2 else day.day)


def _checked_in(bookings: DataFrame, first: dt.date, last: dt.date) -> Column:
    """Check-in within the dates.  On a table stored by month this also names the months, so others aren't read."""
    within = F.col("check_in_date").between(F.lit(first), F.lit(last))
    if "check_in_month" not in bookings.columns:
        return within
    return within & F.col("check_in_month").between(f"{first:%Y-%m}", f"{last:%Y-%m}")


def revenue_year_on_year(lodgings: DataFrame, bookings: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Completed bookings and revenue per property for check-ins from ``first`` to ``last``, beside those a year earlier."""
    now, then = _checked_in(bookings, first, last), _checked_in(bookings, _year_before(first), _year_before(last))
    totals = bookings.where((now | then) & is_status("status", "completed")).groupBy("property_id").agg(*(
        column for when, prefix in ((now, ""), (then, "previous_")) for column in (
            F.count_if(when).alias(f"{prefix}bookings"),
            F.coalesce(sum_where(when, "revenue"), F.lit(0)).cast("decimal(22,2)").alias(f"{prefix}revenue"))))
    change = (F.col("revenue") - F.col("previous_revenue")).cast("decimal(23,2)")
    share = F.round(F.try_divide(change * 100, F.when(F.col("previous_revenue") > 0, F.col("previous_revenue"))), 2).cast("decimal(38,2)")
    return totals.join(lodgings.select("property_id", "property_name"), "property_id").select(
        "property_id", "property_name", "bookings", "revenue", "previous_bookings", "previous_revenue",
        change.alias("revenue_change"), share.alias("change_pct"))
