"""Business reports over properties (lodgings), customers and bookings.

Every report is a pure function of DataFrames.  Bookings are aggregated per
property or customer *before* the join with the dimension, so the hot
property or customer costs one partial-aggregate row per task, and the join
is dimension-sized.  Means are exact decimals rounded once.  Sorts follow the
source semantics (NULL measures first in descending order, NULL text last in
ascending order) and break ties by the row's key so output is stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgewise.functions.columns import (count_where, exact_mean, exact_mean_of_int, full_name,
                                         is_status, month_text, nights, normalized_status, percent,
                                         sum_where)
from lodgewise.operators.ranking import descending_rank
from lodgewise.plans.catalog import gold_report

REVENUE_SUM = "decimal(22,2)"


def _completed(bookings: DataFrame) -> DataFrame:
    return bookings.where(F.col("status") == F.lit("completed"))


def _property_completed_totals(bookings: DataFrame, with_stays: bool = False) -> DataFrame:
    """Per property id: completed rows, revenue sum, non-NULL revenue count (and stay facts)."""
    aggs = [F.count(F.lit(1)).alias("completed_bookings"),
            F.sum("revenue").alias("total_revenue"),
            F.count("revenue").alias("_revenues")]
    if with_stays:
        aggs.append(F.sum(nights()).alias("_nights"))
    return _completed(bookings).groupBy("property_id").agg(*aggs)


def property_revenue(lodgings: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per property with a completed stay: count, revenue, mean revenue (2 dp), mean nights (1 dp)."""
    totals = _property_completed_totals(bookings, with_stays=True)
    return (lodgings.select("property_id", "property_name", "location", "property_type")
            .join(totals, "property_id")
            .select("property_id", "property_name", "location", "property_type",
                    "completed_bookings",
                    F.col("total_revenue").cast(REVENUE_SUM).alias("total_revenue"),
                    exact_mean("total_revenue", "_revenues", 2).alias("avg_revenue_per_booking"),
                    exact_mean_of_int("_nights", "completed_bookings", 1).alias("avg_stay_nights"))
            .orderBy(F.col("total_revenue").desc_nulls_first(), "property_id"))


def gold_property_revenue(lodgings: DataFrame, bookings: DataFrame) -> DataFrame:
    """The property revenue report plus star rating and first/last completed check-in."""
    return gold_report("vw_property_revenue_report", lodgings=lodgings, bookings=bookings)


def property_revenue_all(lodgings: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every property, zero-filled: completed count, revenue and mean revenue (6 dp)."""
    totals = _property_completed_totals(bookings)
    total = F.coalesce(F.col("total_revenue"), F.lit(0)).cast(REVENUE_SUM)
    return (lodgings.select("property_id", "property_name", "property_type", "location")
            .join(totals, "property_id", "left")
            .select("property_id", "property_name", "property_type", "location",
                    F.coalesce("completed_bookings", F.lit(0)).cast("long").alias("completed_bookings"),
                    total.alias("total_revenue"),
                    F.coalesce(exact_mean(total, "_revenues", 6),
                               F.lit(0).cast("decimal(38,6)")).alias("avg_revenue_per_booking"))
            .orderBy(F.col("total_revenue").desc_nulls_first(), "property_id"))


def _status_groups(lodgings: DataFrame, bookings: DataFrame, unbooked_count: int) -> DataFrame:
    per_property = (bookings.groupBy("property_id", "status")
                    .agg(F.count(F.lit(1)).alias("_n"), F.sum("revenue").alias("_rev")))
    return (lodgings.select("property_id", "property_name")
            .join(per_property, "property_id", "left")
            .groupBy("property_name", "status")
            .agg(F.sum(F.coalesce("_n", F.lit(unbooked_count))).cast("long").alias("booking_count"),
                 F.coalesce(F.sum("_rev"), F.lit(0)).cast(REVENUE_SUM).alias("status_revenue"))
            .orderBy(F.col("property_name").asc_nulls_last(), F.col("status").asc_nulls_last()))


def status_by_property(lodgings: DataFrame, bookings: DataFrame) -> DataFrame:
    """Count and revenue per property name and status; an unbooked property counts 1 (its outer-join row)."""
    return _status_groups(lodgings, bookings, unbooked_count=1)


def status_by_property_booked_only(lodgings: DataFrame, bookings: DataFrame) -> DataFrame:
    """As :func:`status_by_property`, but an unbooked property counts 0 bookings."""
    return _status_groups(lodgings, bookings, unbooked_count=0)


def monthly_revenue(bookings: DataFrame) -> DataFrame:
    """Completed bookings, revenue and mean value per check-in month (whole stay in its check-in month)."""
    return (_completed(bookings)
            .groupBy(month_text("check_in_date").alias("stay_month"))
            .agg(F.count(F.lit(1)).alias("completed_bookings"),
                 F.sum("revenue").alias("_total"),
                 F.count("revenue").alias("_revenues"))
            .select("stay_month", "completed_bookings",
                    F.col("_total").cast(REVENUE_SUM).alias("monthly_revenue"),
                    exact_mean("_total", "_revenues", 2).alias("avg_booking_value"))
            .orderBy("stay_month"))


def gold_monthly_revenue(bookings: DataFrame) -> DataFrame:
    """Dashboard form of :func:`monthly_revenue`."""
    return gold_report("vw_monthly_revenue", bookings=bookings)


def _customer_spend(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """One row per distinct customer (id, names, tier, country) joined to its completed totals.

    Identical customers rows each bring the id's bookings, so totals scale by
    the number of such rows.
    """
    spend = (_completed(bookings).groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("_stays"), F.sum("revenue").alias("_spend"),
                  F.count("revenue").alias("_revenues")))
    people = (customers.groupBy("customer_id", "first_name", "last_name", "loyalty_tier", "country")
              .agg(F.count(F.lit(1)).alias("_copies")))
    return (people.join(spend, "customer_id")
            .select("customer_id",
                    full_name().alias("customer_name"),
                    "loyalty_tier", "country",
                    (F.col("_stays") * F.col("_copies")).alias("completed_stays"),
                    (F.col("_spend") * F.col("_copies").cast("decimal(20,0)")).cast(REVENUE_SUM).alias("_total"),
                    (F.col("_revenues") * F.col("_copies")).alias("_revenues"),
                    "first_name", "last_name"))


def top_customers(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every customer with a completed stay, ranked by spend (ties share a rank and leave a gap)."""
    spend = _customer_spend(customers, bookings)
    ranked = descending_rank(spend, "_total", "spend_rank")
    return (ranked
            .select("customer_id", "customer_name", "loyalty_tier", "country", "completed_stays",
                    F.col("_total").alias("total_spend"),
                    exact_mean("_total", "_revenues", 2).alias("avg_spend_per_stay"),
                    "spend_rank", "first_name", "last_name")
            .orderBy(F.col("total_spend").desc_nulls_first(), "customer_id",
                     F.col("first_name").asc_nulls_last(), F.col("last_name").asc_nulls_last())
            .drop("first_name", "last_name"))


def gold_top_customers(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Dashboard form of :func:`top_customers`: no mean, spend named lifetime_spend, unsorted."""
    return gold_report("vw_top_customers", customers=customers, bookings=bookings)


def top_customers_top_n(customers: DataFrame, bookings: DataFrame, n: int = 100) -> DataFrame:
    """Customers ranked ``n`` or better, ties at the boundary kept.

    A customer ranked ``n`` or better has one of the ``n`` largest different
    spends, so only those few are ranked, by how many customers hold a larger one.
    """
    spend = _customer_spend(customers, bookings)
    largest_first = F.col("_total").desc_nulls_first()
    largest = (spend.groupBy("_total").agg(F.count(F.lit(1)).alias("_held"))
               .orderBy(largest_first).limit(n))
    larger = Window.orderBy(largest_first).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (largest.select(F.col("_total").alias("_spend"),
                            (F.coalesce(F.sum("_held").over(larger), F.lit(0)) + 1).cast("long").alias("spend_rank"))
             .where(F.col("spend_rank") <= n))
    return (spend.join(F.broadcast(ranks), F.col("_total").eqNullSafe(F.col("_spend")))  # at most n rows
            .select("customer_id", "customer_name", "loyalty_tier", "country", "completed_stays",
                    F.col("_total").alias("total_spend"), "spend_rank",
                    "first_name", "last_name")
            .orderBy("spend_rank", "customer_id", F.col("first_name").asc_nulls_last(),
                     F.col("last_name").asc_nulls_last())
            .drop("first_name", "last_name"))


def revenue_at_risk(lodgings: DataFrame, bookings: DataFrame) -> DataFrame:
    """Confirmed bookings per property name: count, revenue and the stay window they cover."""
    per_property = (bookings.where(F.col("status") == F.lit("confirmed"))
                    .groupBy("property_id")
                    .agg(F.count(F.lit(1)).alias("_n"), F.sum("revenue").alias("_rev"),
                         F.min("check_in_date").alias("_first"), F.max("check_out_date").alias("_last")))
    return (lodgings.select("property_id", "property_name")
            .join(per_property, "property_id")
            .groupBy("property_name")
            .agg(F.sum("_n").cast("long").alias("upcoming_bookings"),
                 F.sum("_rev").cast(REVENUE_SUM).alias("revenue_at_risk"),
                 F.min("_first").alias("earliest_check_in"),
                 F.max("_last").alias("latest_check_out"))
            .orderBy(F.col("revenue_at_risk").desc_nulls_first(), "property_name"))


def _cancellation(lodgings: DataFrame, bookings: DataFrame, unbooked_count: int) -> DataFrame:
    per_property = (bookings.groupBy("property_id")
                    .agg(F.count(F.lit(1)).alias("_n"),
                         count_where(is_status("status", "completed")).alias("_completed"),
                         count_where(is_status("status", "cancelled")).alias("_cancelled"),
                         count_where(is_status("status", "confirmed")).alias("_confirmed")))
    grouped = (lodgings.select("property_id", "property_name")
               .join(per_property, "property_id", "left")
               .groupBy("property_name")
               .agg(F.sum(F.coalesce("_n", F.lit(unbooked_count))).cast("long").alias("total_bookings"),
                    F.coalesce(F.sum("_completed"), F.lit(0)).cast("long").alias("completed"),
                    F.coalesce(F.sum("_cancelled"), F.lit(0)).cast("long").alias("cancelled"),
                    F.coalesce(F.sum("_confirmed"), F.lit(0)).cast("long").alias("confirmed")))
    return (grouped
            .withColumn("cancellation_rate_pct", percent("cancelled", "total_bookings"))
            .orderBy(F.col("cancellation_rate_pct").desc_nulls_first(), "property_name"))


def cancellation_rate(lodgings: DataFrame, bookings: DataFrame) -> DataFrame:
    """Status counts and cancelled share per property name; an unbooked property counts 1."""
    return _cancellation(lodgings, bookings, unbooked_count=1)


def cancellation_rate_booked_only(lodgings: DataFrame, bookings: DataFrame) -> DataFrame:
    """As :func:`cancellation_rate`, but an unbooked name has 0 bookings and a NULL rate."""
    return _cancellation(lodgings, bookings, unbooked_count=0)


def gold_executive_summary(bookings: DataFrame) -> DataFrame:
    """Exactly one row: status counts, realised and pipeline revenue, cancellation rate."""
    return gold_report("vw_executive_summary", bookings=bookings)


def booking_details(bookings: DataFrame, lodgings: DataFrame, customers: DataFrame) -> DataFrame:
    """One denormalised row per booking with property and customer names, stay and nights."""
    return (bookings
            .join(lodgings.select("property_id", "property_name"), "property_id")
            .join(customers.select("customer_id", full_name().alias("customer_name")), "customer_id")
            .select("booking_id", "property_name", "customer_name", "booking_date",
                    F.col("check_in_date").alias("check_in"), F.col("check_out_date").alias("check_out"),
                    nights().alias("nights"), "status", "revenue")
            .orderBy(F.col("booking_date").desc_nulls_first(), "booking_id"))


def revenue_by_status(bookings: DataFrame) -> DataFrame:
    """Count, revenue and mean revenue (6 dp) for every status spelling present."""
    return (bookings.groupBy("status")
            .agg(F.count(F.lit(1)).alias("booking_count"),
                 F.sum("revenue").cast(REVENUE_SUM).alias("total_revenue"),
                 F.count("revenue").alias("_revenues"))
            .select("status", "booking_count", "total_revenue",
                    exact_mean("total_revenue", "_revenues", 6).alias("avg_revenue"))
            .orderBy(F.col("status").asc_nulls_last()))


def _history(people: DataFrame, bookings: DataFrame, cancelled: F.Column) -> DataFrame:
    """people: customer_id, full_name, nationality (one row per source row)."""
    per_customer = (bookings.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("_n"),
                         count_where(is_status("status", "completed")).alias("_completed"),
                         count_where(cancelled).alias("_canceled"),
                         F.sum("revenue").alias("_rev")))
    groups = people.groupBy("customer_id", "full_name", "nationality").agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")
    return (groups.join(per_customer, "customer_id", "left")
            .select("customer_id", "full_name", "nationality",
                    (F.coalesce("_n", F.lit(0)) * copies).cast("long").alias("total_bookings"),
                    (F.coalesce("_completed", F.lit(0)) * copies).cast("long").alias("completed"),
                    (F.coalesce("_canceled", F.lit(0)) * copies).cast("long").alias("canceled"),
                    (F.coalesce("_rev", F.lit(0)) * copies.cast("decimal(20,0)")).cast(REVENUE_SUM)
                    .alias("lifetime_revenue"))
            .orderBy(F.col("lifetime_revenue").desc_nulls_first(), "customer_id",
                     F.col("full_name").asc_nulls_last(), F.col("nationality").asc_nulls_last()))


def customer_history(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every customer: total, completed and cancelled bookings and revenue over all statuses."""
    people = customers.select("customer_id", full_name().alias("full_name"),
                              F.col("country").alias("nationality"))
    return _history(people, bookings, is_status("status", "cancelled"))


def property_dashboard(kpis: DataFrame) -> DataFrame:
    """The stored per-property KPI table, richest first; reads no bookings."""
    return (kpis.select("property_name", "property_type", "location", "completed_bookings",
                        "total_revenue", "computed_at", "property_id")
            .orderBy(F.col("total_revenue").desc_nulls_first(), "property_id")
            .drop("property_id"))


# Reports over the partner feed (its own schema: check_in/check_out, full_name, nationality).

def partner_property_revenue_all(lodgings: DataFrame, partner_bookings: DataFrame) -> DataFrame:
    """Every property, zero-filled, over completed partner bookings."""
    return property_revenue_all(lodgings, partner_bookings.select("property_id", "status", "revenue"))


def partner_customer_history(partner_guests: DataFrame, partner_bookings: DataFrame) -> DataFrame:
    """Per partner guest: bookings, completed, cancelled (either spelling) and revenue."""
    cancelled = F.coalesce(F.col("status").isin("canceled", "cancelled"), F.lit(False))
    return _history(partner_guests.select("customer_id", "full_name", "nationality"),
                    partner_bookings, cancelled)


def partner_booking_details(partner_bookings: DataFrame, lodgings: DataFrame,
                            partner_guests: DataFrame) -> DataFrame:
    """One row per partner booking with property name, guest name, nights and normalised status."""
    return (partner_bookings
            .join(lodgings.select("property_id", "property_name"), "property_id")
            .join(partner_guests.select("customer_id", F.col("full_name").alias("customer_name")),
                  "customer_id")
            .select("booking_id", "property_name", "customer_name", "booking_date",
                    "check_in", "check_out", nights("check_in", "check_out").alias("nights"),
                    normalized_status().alias("status"), "revenue")
            .orderBy(F.col("booking_date").desc_nulls_first(), "booking_id"))


def partner_revenue_by_status(partner_bookings: DataFrame) -> DataFrame:
    """Count, revenue and mean revenue per normalised partner status."""
    return revenue_by_status(partner_bookings.select(normalized_status().alias("status"), "revenue"))


def occupancy_by_month(lodgings: DataFrame, bookings: DataFrame) -> DataFrame:
    """Nights sold per property and calendar month, each completed stay split over the months it spans.

    A stay from 2024-12-30 to 2025-01-03 sells 2 nights in 2024-12 and 2 in
    2025-01.  Stays whose check-out is not after check-in sell no nights.  Each
    stay becomes one row per month it touches (bounded by its length in
    months), and nights are summed with a partial aggregate per property and
    month before the property names are joined on.  ``stays`` counts the
    completed bookings with nights in the month; ``capacity_nights`` is the
    property's capacity times the days in the month, and ``occupancy_pct`` the
    share of it sold (2 dp, NULL without a positive capacity).
    """
    stays = _completed(bookings).where(F.col("check_out_date") > F.col("check_in_date"))
    first = F.trunc("check_in_date", "month")
    last = F.trunc(F.date_sub("check_out_date", 1), "month")
    months = stays.select("property_id", "check_in_date", "check_out_date",
                          F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("_month"))
    month_end = F.add_months(F.col("_month"), 1)
    per_month = months.select(
        "property_id", "_month",
        F.datediff(F.least("check_out_date", month_end), F.greatest("check_in_date", "_month")).alias("_nights"))
    totals = per_month.groupBy("property_id", "_month").agg(
        F.count(F.lit(1)).alias("stays"), F.sum("_nights").cast("long").alias("nights_sold"))
    days = F.datediff(F.add_months(F.col("_month"), 1), F.col("_month"))
    capacity_nights = F.when(F.col("capacity") > 0, F.col("capacity").cast("long") * days)
    return (lodgings.select("property_id", "property_name", "capacity")
            .join(totals, "property_id")
            .select("property_id", "property_name", month_text("_month").alias("month"), "stays", "nights_sold",
                    capacity_nights.alias("capacity_nights"),
                    percent("nights_sold", capacity_nights).alias("occupancy_pct"))
            .orderBy("property_id", "month"))


def _nearest_rank(values: DataFrame, group: list[str], value: str, count: str, quantiles: dict[str, float]):
    """Nearest-rank quantiles of ``value`` weighted by ``count`` per ``group``, as aggregate columns.

    ``values`` holds one row per group and distinct value.  The q-quantile is
    the smallest value whose running count reaches ``ceil(q * total)``.  The
    running count is a window over the distinct values of one group, so its
    size is bounded by the value range, not by the number of rows counted.
    """
    running = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group)
    ranked = (values.withColumn("_upto", F.sum(count).over(running))
              .withColumn("_total", F.sum(count).over(whole)))
    return ranked, [F.min(F.when(F.col("_upto") >= F.ceil(F.col("_total") * F.lit(q)), F.col(value)))
                    .alias(name) for name, q in quantiles.items()]


def booking_lead_time(lodgings: DataFrame, bookings: DataFrame) -> DataFrame:
    """Days from booking to check-in per property type, check-in month and status.

    Completed and cancelled bookings are reported apart; other statuses and
    rows without both dates are left out.  Property types are compared after
    trimming and lower-casing, so ``Hotel `` and ``hotel`` are one type; a
    booking whose property is unknown has no type and is left out.  Besides the
    count, mean (2 dp, exact), minimum and maximum, the median and the 90th
    percentile are nearest-rank values, so they are whole days taken from the
    data.

    Bookings are first counted per property, month, status and lead time with
    a partial aggregate, so the hot property becomes a bounded number of rows
    (months x statuses x distinct lead times) before the join with lodgings.
    """
    lead = F.datediff("check_in_date", "booking_date")
    counted = (bookings.where(F.col("status").isin("completed", "cancelled")
                              & F.col("booking_date").isNotNull() & F.col("check_in_date").isNotNull())
               .groupBy("property_id", F.trunc("check_in_date", "month").alias("_month"), "status",
                        lead.alias("lead_days"))
               .agg(F.count(F.lit(1)).alias("_n")))
    types = lodgings.select("property_id", F.lower(F.trim("property_type")).alias("property_type"))
    group = ["property_type", "_month", "status"]
    per_value = (counted.join(types, "property_id")
                 .groupBy(*group, "lead_days").agg(F.sum("_n").alias("_n")))
    ranked, quantiles = _nearest_rank(per_value, group, "lead_days", "_n",
                                      {"median_lead_days": 0.5, "p90_lead_days": 0.9})
    return (ranked.groupBy(*group)
            .agg(F.sum("_n").cast("long").alias("bookings"),
                 F.sum(F.col("lead_days").cast("long") * F.col("_n")).alias("_lead_sum"),
                 F.min("lead_days").alias("min_lead_days"), *quantiles, F.max("lead_days").alias("max_lead_days"))
            .select("property_type", month_text("_month").alias("month"), "status", "bookings",
                    exact_mean_of_int("_lead_sum", "bookings", 2).alias("avg_lead_days"),
                    "min_lead_days", "median_lead_days", "p90_lead_days", "max_lead_days")
            .orderBy(F.col("property_type").asc_nulls_last(), "month", "status"))


def loyalty_revenue(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Customers, bookings, completed stays and revenue, and cancellation rate per loyalty tier and country.

    Tiers are compared after trimming and lower-casing; countries are kept as
    stored.  A customer id counts once per distinct (tier, country) it is
    stored with, so an exact repeat of a customer row counts its bookings once
    while an id stored with two tiers counts in both.  Customers without
    bookings count as customers with 0 bookings.  ``cancellation_rate_pct`` is
    the share of all their bookings that are cancelled (NULL without
    bookings); ``avg_revenue_per_stay`` is the exact mean of the non-NULL
    completed revenues.

    Bookings are aggregated per customer id before the join, so the corporate
    account is one row; the final grouping has few keys and combines map-side.
    """
    completed = is_status("status", "completed")
    per_customer = (bookings.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("_n"),
                         count_where(completed).alias("_stays"),
                         count_where(is_status("status", "cancelled")).alias("_cancelled"),
                         sum_where(completed, "revenue").alias("_rev"),
                         count_where(completed & F.col("revenue").isNotNull()).alias("_revenues")))
    people = customers.select("customer_id", F.lower(F.trim("loyalty_tier")).alias("loyalty_tier"),
                              "country").distinct()
    return (people.join(per_customer, "customer_id", "left")
            .groupBy("loyalty_tier", "country")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_bookings"),
                 F.coalesce(F.sum("_stays"), F.lit(0)).cast("long").alias("completed_stays"),
                 F.coalesce(F.sum("_rev"), F.lit(0)).cast(REVENUE_SUM).alias("completed_revenue"),
                 F.coalesce(F.sum("_revenues"), F.lit(0)).alias("_revenues"),
                 F.coalesce(F.sum("_cancelled"), F.lit(0)).cast("long").alias("cancelled"))
            .select("loyalty_tier", "country", "customers", "total_bookings", "completed_stays",
                    "completed_revenue", exact_mean("completed_revenue", "_revenues", 2).alias("avg_revenue_per_stay"),
                    "cancelled", percent("cancelled", "total_bookings").alias("cancellation_rate_pct"))
            .orderBy(F.col("completed_revenue").desc(), F.col("loyalty_tier").asc_nulls_last(),
                     F.col("country").asc_nulls_last()))


def repeat_guests(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Guests who came back, per loyalty tier.

    A guest is a customer id with a completed stay that has a check-in date.
    ``returning_guests`` have two or more such stays; ``returned_within_year``
    have two whose check-ins are at most 365 days apart (two on one day
    count).  Shares are percentages of ``guests`` (2 dp).  Tiers are compared
    after trimming and lower-casing, and an id counts once per distinct tier
    it is stored with; ids matching no customer are left out.

    Stays are first counted per guest and check-in day (a partial
    aggregate), so the window that finds the gap to the previous stay holds at
    most one row per day of the date span for any guest, the corporate
    account included.
    """
    days = (_completed(bookings)
            .where(F.col("customer_id").isNotNull() & F.col("check_in_date").isNotNull())
            .groupBy("customer_id", "check_in_date").agg(F.count(F.lit(1)).alias("_n")))
    previous = F.lag("check_in_date").over(Window.partitionBy("customer_id").orderBy("check_in_date"))
    gaps = days.withColumn("_gap", F.datediff("check_in_date", previous))
    per_guest = gaps.groupBy("customer_id").agg(
        F.sum("_n").alias("_stays"),
        F.bool_or((F.col("_n") >= 2) | F.coalesce(F.col("_gap") <= 365, F.lit(False))).alias("_within"))
    tiers = customers.select("customer_id", F.lower(F.trim("loyalty_tier")).alias("loyalty_tier")).distinct()
    return (tiers.join(per_guest, "customer_id")
            .groupBy("loyalty_tier")
            .agg(F.count(F.lit(1)).alias("guests"),
                 count_where(F.col("_stays") >= 2).alias("returning_guests"),
                 count_where(F.col("_within")).alias("returned_within_year"))
            .select("loyalty_tier", "guests", "returning_guests", "returned_within_year",
                    percent("returning_guests", "guests").alias("returning_pct"),
                    percent("returned_within_year", "guests").alias("within_year_pct"))
            .orderBy(F.col("loyalty_tier").asc_nulls_last()))
