"""Health of the change feed and of the load history: batches out of order and batches repeated.

A change batch is all rows of one ``batch_id``; loads apply batches in
order of sending, so a batch sent after a batch with a higher id, or the same
rows sent again under a new id, change what a load does.  One report counts
both per day of sending; another counts loads that repeated an earlier load,
per month of loading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgewise.functions.columns import month_text, nights
from lodgewise.operators.dominance import sums_of_earlier
from lodgewise.operators.ordering import min_of_later, sum_of_earlier
from lodgewise.session import pinned

# The columns a batch carries besides its id and sending time.
CONTENT = ("booking_id", "property_id", "customer_id", "booking_date", "check_in_date", "check_out_date",
           "status", "revenue")


def _row_hashes(rows: DataFrame, at: str) -> DataFrame:
    """batch_id, the batch time ``at`` as ``_at``, the content and two independent hashes of it.

    NULL flags are hashed too, so a NULL is kept apart from a value moved
    into the next column.  Rows without a batch id belong to no batch and are
    left out.
    """
    parts = [c for name in CONTENT for c in (F.col(name), F.col(name).isNull())]
    return rows.where(F.col("batch_id").isNotNull()).select(
        "batch_id", F.col(at).alias("_at"), *CONTENT,
        F.xxhash64(*parts).alias("_h1"), F.hash(*reversed(parts)).alias("_h2"))


def _batches(rows: DataFrame) -> DataFrame:
    """One row per batch: its earliest time, row count and content fingerprint (order-free hash sums)."""
    return (rows.groupBy("batch_id")
            .agg(F.min("_at").alias("_at"), F.count(F.lit(1)).alias("_rows"),
                 F.sum(F.col("_h1").cast("decimal(38,0)")).alias("_fp1"),
                 F.sum(F.col("_h2").cast("long")).alias("_fp2")))


def resent_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch id: whether it repeats, row for row, a batch sent before it.

    ``rows`` carries the row hashes; ``batches`` has one row per batch with its
    row count, content fingerprint (sums of the row hashes, which ignore row
    order) and time ``_at``.  Batches sharing a fingerprint are grouped; the
    first sent is the original and each other one is a candidate.  A
    candidate is confirmed by comparing its rows with the original's exactly
    (per distinct row, equal counts), so a hash collision never marks a batch.
    """
    first = Window.partitionBy("_rows", "_fp1", "_fp2").orderBy("_at", "batch_id")
    candidates = (batches.withColumn("_original", F.first("batch_id").over(first))
                  .where(F.col("_original") != F.col("batch_id"))
                  .select("batch_id", "_original"))

    def counted(side: DataFrame) -> DataFrame:
        return side.groupBy("_pair", "_of", "_h1", *CONTENT).agg(F.count(F.lit(1)).alias("_n"))

    resent_rows = counted(rows.join(candidates, "batch_id")
                          .select(F.col("batch_id").alias("_of"), F.col("_original").alias("_pair"), "_h1", *CONTENT))
    originals = candidates.select(F.col("_original").alias("batch_id")).distinct()
    original_rows = counted(rows.join(originals, "batch_id")
                            .select(F.col("batch_id").alias("_of"), F.col("batch_id").alias("_pair"), "_h1", *CONTENT))
    o = original_rows.alias("o")
    r = resent_rows.alias("r")
    same = [F.col("r._pair") == F.col("o._pair"), F.col("r._h1") == F.col("o._h1")]
    same += [F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) for c in CONTENT]
    matched = (r.join(o, same).where(F.col("r._n") == F.col("o._n"))
               .groupBy(F.col("r._of").alias("batch_id")).agg(F.count(F.lit(1)).alias("_matched")))
    distinct_resent = resent_rows.groupBy(F.col("_of").alias("batch_id")).agg(F.count(F.lit(1)).alias("_distinct"))
    distinct_original = (original_rows.groupBy(F.col("_of").alias("_original"))
                         .agg(F.count(F.lit(1)).alias("_distinct_original")))
    return (candidates.join(distinct_resent, "batch_id").join(distinct_original, "_original")
            .join(matched, "batch_id")
            .where((F.col("_matched") == F.col("_distinct")) & (F.col("_distinct") == F.col("_distinct_original")))
            .select("batch_id", F.lit(True).alias("resent")))


def late_batches(updates: DataFrame) -> DataFrame:
    """Per day of sending: batches and rows sent, how many were sent late, and how many were re-sent.

    A batch is sent at its earliest ``sent_at``.  It is re-sent when an
    earlier-sent batch (or one sent at the same time with a lower id) holds
    exactly the same rows, repeats included, under another id.  It is late
    when some batch with a higher id, not itself a re-send, was sent before
    it.  Re-sends take the next free ids but go out soon after their
    originals, so counting them as witnesses would mark every batch between
    an original and its re-send late.  Rows without a batch id belong to no
    batch and are left out.
    """
    rows = _row_hashes(updates, "sent_at")
    batches = _batches(rows).withColumn("_sent_us", F.unix_micros("_at"))
    marked = (batches.join(resent_batches(rows, batches), "batch_id", "left")
              .withColumn("_resent", F.coalesce("resent", F.lit(False)))
              .withColumn("_witness_us", F.when(~F.col("_resent"), F.col("_sent_us"))))
    ordered = min_of_later(marked, "batch_id", "_witness_us", "_later_sent_us")
    flagged = ordered.select(F.to_date("_at").alias("sent_day"), "_rows", "_resent",
                             F.coalesce(F.col("_later_sent_us") < F.col("_sent_us"), F.lit(False)).alias("_late"))
    report = (flagged.groupBy("sent_day")
              .agg(F.count(F.lit(1)).alias("batches"), F.sum("_rows").cast("long").alias("rows"),
                   F.count(F.when(F.col("_late"), 1)).alias("late_batches"),
                   F.coalesce(F.sum(F.when(F.col("_late"), F.col("_rows"))), F.lit(0)).cast("long")
                   .alias("late_rows"),
                   F.count(F.when(F.col("_resent"), 1)).alias("resent_batches"),
                   F.coalesce(F.sum(F.when(F.col("_resent"), F.col("_rows"))), F.lit(0)).cast("long")
                   .alias("resent_rows"))
              .orderBy("sent_day"))
    return report


def load_history(audit: DataFrame) -> DataFrame:
    """Per month of loading: loads, rows, distinct bookings, and loads that repeated an earlier load.

    ``audit`` holds every staged row of past loads with its ``batch_id`` and
    ``loaded_at``.  A load is repeated when an earlier load (or one at the
    same time with a lower id) staged exactly the same rows, repeats
    included, under another id.  ``bookings`` counts the distinct non-NULL
    booking ids staged in the month.
    """
    rows = _row_hashes(audit, "loaded_at")
    batches = _batches(rows)
    month = month_text("_at")
    per_load = (batches.join(resent_batches(rows, batches), "batch_id", "left")
                .groupBy(month.alias("load_month"))
                .agg(F.count(F.lit(1)).alias("loads"), F.sum("_rows").cast("long").alias("rows"),
                     F.count(F.when(F.col("resent"), 1)).alias("repeated_loads"),
                     F.coalesce(F.sum(F.when(F.col("resent"), F.col("_rows"))), F.lit(0)).cast("long")
                     .alias("repeated_rows")))
    bookings = (rows.where(F.col("booking_id").isNotNull())
                .groupBy(month.alias("load_month")).agg(F.count_distinct("booking_id").alias("bookings")))
    return (per_load.join(bookings, "load_month", "left")
            .select("load_month", "loads", "rows", F.coalesce("bookings", F.lit(0)).alias("bookings"),
                    "repeated_loads", "repeated_rows")
            .orderBy("load_month"))


# A batch drifts if its distance exceeds what two samples of one distribution reach once in a thousand times.
DRIFT_FACTOR = 1.95


def feed_drift(updates: DataFrame) -> DataFrame:
    """How far the values of each batch lie from those of all batches before it, per measure.

    The distance is the largest gap between the two sides' shares of rows at or
    below any value (the two-sample Kolmogorov-Smirnov distance).  It is reached
    at a value of the batch or just below one, so only those are looked at.
    Missing values count as the lowest.
    """
    batches = pinned(sum_of_earlier(updates.groupBy("batch_id").agg(F.min("sent_at").alias("at"), F.count("*").alias("staged")),
                                    "staged", "earlier", "at", "batch_id"))
    numbers = {"revenue": F.col("revenue"), "nights": nights(), "lead_days": nights("booking_date", "check_in_date")}

    def measured(name: str, text: Column, number: Column) -> Column:
        return F.struct(F.lit(name).alias("measure"), text.cast("string").alias("text"), number.cast("decimal(12,2)").alias("number"))

    values = F.array(measured("status", F.col("status"), F.lit(None)), *(measured(m, F.lit(None), v) for m, v in numbers.items()))
    counted = (updates.select("batch_id", F.explode(values).alias("v")).groupBy("batch_id", "v.measure", "v.text", "v.number")
               .agg(F.count("*").alias("n")).join(batches.select("batch_id", "earlier"), "batch_id"))
    # no two batches have equally many rows before them, so that number stands for the batch
    points = sums_of_earlier(counted.drop("batch_id"), "measure", "earlier", "text", "number")
    own = F.sum("n").over(Window.partitionBy("measure", "earlier").orderBy("text", "number"))
    shares = points.withColumn("own", own).join(batches, "earlier")

    def gap(rows: Column, before: str) -> Column:
        return F.abs(rows / F.col("staged") - F.try_divide(F.col(before), F.col("earlier")))

    distance = F.max(F.greatest(gap(F.col("own"), "upto"), gap(F.col("own") - F.col("n"), "below")))
    both = F.col("staged") + F.col("earlier")
    limit = DRIFT_FACTOR * F.sqrt(F.try_divide(both, F.col("staged").cast("double") * F.col("earlier")))
    return (shares.groupBy("batch_id", "measure", "staged", "earlier").agg(distance.alias("distance"))
            .withColumn("drifted", F.coalesce(F.col("distance") > limit, F.lit(False))))
