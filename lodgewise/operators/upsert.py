"""All-or-nothing batch upserts, resolved for every batch at once.

Batches apply in order, each on the result of the earlier ones, and each is
applied whole or not at all.  Applying them one by one would take one
round of Spark jobs per batch.  Instead we iterate on the set of applied
batches:

    outcomes_0     = judge every batch against the stored table alone
    outcomes_{i+1} = judge every batch against the state left by the batches
                     that outcomes_i applies

until no outcome changes.  A batch's outcome depends only on the outcomes of
earlier batches, so after round i the first i batches are right; and at a
fixpoint every batch sees exactly the state the one-by-one load would give
it.  In practice few batches change outcome, and two or three rounds
suffice.  Each round is a handful of batch-sized stages; the stored table is
read once, through a semi-join on the staged keys.

The effect of the applied batches on a stored row is then: it changed iff
some applied full (non-NULL) staged status and revenue for its key differ
from it in a field the row has non-NULL, and then it ends with the last
applied full values.  A key no stored row held gets the row its first
applied batch inserted, again ending with the last applied full values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgewise.operators.changes import ORDER, BatchJudge, updated_by
from lodgewise.schemas import BATCH_COLUMNS


def resolve(judge: BatchJudge) -> DataFrame:
    """The per-batch judgement at the fixpoint (``_ok`` = applied).  Only a count reaches the driver per round."""
    def judged(applied: DataFrame | None) -> DataFrame:
        # cached as well, so that Spark knows how small the list of batches is and need not move staged rows to it
        outcomes = judge.judge(applied).checkpoint().persist()
        outcomes.count()
        return outcomes

    current = judged(None)
    while True:
        applied = current.select("batch_id", F.col("_ok").alias("_applied"))
        following = judged(applied)
        flips = (current.select("batch_id", F.col("_ok").alias("_was"))
                 .join(following.select("batch_id", F.col("_ok").alias("_now")), "batch_id")
                 .where(F.col("_was") != F.col("_now")).count())
        current.unpersist()
        current = following
        if flips == 0:
            return current


def key_effects(judge: BatchJudge, final: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-key effect of the applied batches, inserted rows).

    The per-key effect is the last full staged status and revenue and the
    bounds of all full staged values, which decide for each stored row
    whether it changed (see :func:`lodgewise.operators.changes.updated_by`).
    """
    applied = final.select("batch_id", F.col("_ok").alias("_applied"))
    jv = judge.judged_variants(applied).where("_applied")
    full = jv.where(F.col("status").isNotNull() & F.col("revenue").isNotNull())
    keys = full.groupBy("booking_id").agg(
        F.max_by(F.struct("status", "revenue"), ORDER).alias("_final"),
        F.min("status").alias("_min_s"), F.max("status").alias("_max_s"),
        F.min("revenue").alias("_min_r"), F.max("revenue").alias("_max_r"))
    inserting = jv.where("_new").select("batch_id", "booking_id")
    inserted = (judge.facts.join(inserting, ["batch_id", "booking_id"])
                .select("batch_id", *BATCH_COLUMNS))
    return keys, inserted


def apply_to_stored(rows: DataFrame, effects: DataFrame, as_of: Column, partition: tuple[str, ...]) -> DataFrame:
    """Stored rows with the applied batches' status, revenue and update stamp.

    ``effects`` holds the per-key effects for each ``partition`` that has rows of
    the key.  They travel with the rows in the one shuffle that lays the rows
    out by partition and key, so no join has to move the stored rows as well.
    """
    layout = [*partition, "booking_id"]
    effect = F.struct("_final", "_min_s", "_max_s", "_min_r", "_max_r").alias("_effect")
    mixed = rows.unionByName(effects.select(*layout, effect), allowMissingColumns=True).repartitionByRange(*layout)
    joined = (mixed.withColumn("_found", F.first("_effect", ignorenulls=True).over(Window.partitionBy(*layout)))
              .where(F.col("_effect").isNull()).select(*rows.columns, "_found.*"))
    changed = F.col("_final").isNotNull() & updated_by(F.col("status"), F.col("revenue"),
                                                        "_min_s", "_max_s", "_min_r", "_max_r")
    out = []
    for c in rows.columns:
        if c == "status":
            out.append(F.when(changed, F.col("_final.status")).otherwise(F.col("status")).alias("status"))
        elif c == "revenue":
            out.append(F.when(changed, F.col("_final.revenue")).otherwise(F.col("revenue")).alias("revenue"))
        elif c == "updated_at":
            out.append(F.when(changed, as_of).otherwise(F.col("updated_at")).alias("updated_at"))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def inserted_bookings(inserted: DataFrame, keys: DataFrame, as_of: Column) -> DataFrame:
    """New bookings with the applied batches' final status and revenue, stamped with the load time."""
    return (inserted.join(keys, "booking_id", "left")
            .select("booking_id", "property_id", "customer_id", "booking_date", "check_in_date",
                    "check_out_date",
                    F.coalesce(F.col("_final.status"), F.col("status")).alias("status"),
                    F.coalesce(F.col("_final.revenue"), F.col("revenue")).alias("revenue"),
                    as_of.cast("timestamp").alias("created_at"), as_of.cast("timestamp").alias("updated_at")))


def batch_results(final: DataFrame, applied_word: str = "applied") -> DataFrame:
    """batch_id, outcome, staged, updated, inserted; a batch not applied changed nothing."""
    ok = F.col("_ok")
    return final.select(
        "batch_id",
        F.when(F.col("_failed"), F.lit("failed")).when(ok, F.lit(applied_word))
        .otherwise(F.lit("rejected")).alias("outcome"),
        "staged",
        F.when(ok, F.col("_would_update")).otherwise(F.lit(0)).cast("long").alias("updated"),
        F.when(ok, F.col("_would_insert")).otherwise(F.lit(0)).cast("long").alias("inserted"),
        ORDER)
