"""Judging change batches against stored bookings.

A change batch is the set of staged rows sharing ``batch_id``.  A staged row
whose key is stored *changes* every stored row of that key whose status or
revenue differs from it (a comparison with a NULL side is never a
difference); a staged row whose key is NULL or unknown is *inserted*.

The load rules, per batch:

* failing: ``null_write`` (a NULL would be written), ``duplicate_insert`` (one
  new key staged twice), ``too_long`` (an id or status over 20 characters,
  trailing spaces aside, on any staged row);
* rejecting: ``bad_status`` and ``negative_revenue`` in a written row;
  ``bad_stay``, ``unknown_property`` and ``unknown_customer`` in an inserted
  row; ``conflicting_repeat`` when a stored key is staged with differing
  status or revenue.

Everything here is batch-sized work: staged rows are pre-aggregated to one
row per (batch, key, staged status/revenue) before any join, and the stored
table is touched once, by a semi-join on the staged keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgewise.functions.columns import (bad_stay, bad_status, bucket_index, negative, normalized_status, reasons,
                                         too_long)
from lodgewise.operators.sieve import with_possible_match
from lodgewise.schemas import BATCH_COLUMNS, LIMITED_BATCH_COLUMNS

FAILING_RULES = ("duplicate_insert", "null_write", "too_long")
REJECTING_RULES = ("bad_stay", "bad_status", "conflicting_repeat", "negative_revenue",
                   "unknown_customer", "unknown_property")
ORDER = "_order"
# Where a staged row lies: its key and, of a key with very many rows, a range of batch order.
SPOT = ("booking_id", "_chunk")


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def with_batch_order(staged: DataFrame, *order_columns: str) -> DataFrame:
    """Add the batch order key: the batch's earliest value of the given columns, then batch_id.

    A batch is all rows sharing batch_id; should its rows disagree on the
    order columns, the batch is ordered by its earliest value.
    """
    firsts = staged.groupBy("batch_id").agg(
        F.struct(*[F.min(c).alias(c) for c in order_columns], F.col("batch_id")).alias(ORDER))
    return staged.join(firsts, "batch_id")


def _known_ids(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def staged_facts(staged: DataFrame, lodgings: DataFrame, customers: DataFrame) -> DataFrame:
    """Staged rows with their state-independent facts (lengths, NULLs, stay, references)."""
    props = _known_ids(lodgings, "property_id", "_pid").withColumn("_pk", F.lit(True))
    custs = _known_ids(customers, "customer_id", "_cid").withColumn("_ck", F.lit(True))
    joined = (staged.join(props, staged["property_id"] == props["_pid"], "left")
              .join(custs, staged["customer_id"] == custs["_cid"], "left"))
    return joined.select(
        *staged.columns,
        _any([too_long(c) for c in LIMITED_BATCH_COLUMNS]).alias("_too_long"),
        _any([F.col(c).isNull() for c in BATCH_COLUMNS]).alias("_any_null"),
        bad_stay().alias("_bad_stay"),
        (F.col("property_id").isNotNull() & F.col("_pk").isNull()).alias("_unknown_property"),
        (F.col("customer_id").isNotNull() & F.col("_ck").isNull()).alias("_unknown_customer"))


def staged_variants(facts: DataFrame) -> DataFrame:
    """One row per (batch, non-NULL key, staged status and revenue), with the key's variant and row counts.

    ``facts`` have their ``_chunk``; the rows lie together by key and chunk.
    """
    v = (facts.where(F.col("booking_id").isNotNull())
         .groupBy("batch_id", ORDER, *SPOT, "status", "revenue")
         .agg(F.count(F.lit(1)).alias("_n"),
              F.bool_or("_any_null").alias("_any_null"),
              F.bool_or("_bad_stay").alias("_bad_stay"),
              F.bool_or("_unknown_property").alias("_unknown_property"),
              F.bool_or("_unknown_customer").alias("_unknown_customer"))
         .repartition(*SPOT))
    w = Window.partitionBy("batch_id", *SPOT)
    return (v.withColumn("_variants", F.count(F.lit(1)).over(w))
            .withColumn("_key_rows", F.sum("_n").over(w)))


def stored_for_staged(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """The stored rows whose booking_id is staged (one semi-join of the stored table)."""
    keys = staged.select("booking_id").where(F.col("booking_id").isNotNull()).distinct()
    return stored.join(keys, "booking_id", "left_semi")


def differs(old_status: Column, old_revenue: Column, status: Column, revenue: Column) -> Column:
    """``old_status <> status OR old_revenue <> revenue`` is TRUE (NULL comparisons never differ)."""
    return F.coalesce((old_status != status) | (old_revenue != revenue), F.lit(False))


def updated_by(status: Column, revenue: Column, min_s: str, max_s: str, min_r: str, max_r: str) -> Column:
    """Whether a stored row with this status and revenue was changed by any of a key's applied
    full (non-NULL) staged values, given their smallest and largest status and revenue.

    A full staged value changes the row exactly when it differs from it in a field the row has
    non-NULL; the row then holds full values and follows every later full value.  So the row
    changed iff some staged value differs from it in such a field, which the bounds decide.  A
    row whose status and revenue are both NULL never changes.
    """
    s_moves = status.isNotNull() & ((F.col(min_s) != status) | (F.col(max_s) != status))
    r_moves = revenue.isNotNull() & ((F.col(min_r) != revenue) | (F.col(max_r) != revenue))
    return F.coalesce(s_moves, F.lit(False)) | F.coalesce(r_moves, F.lit(False))


def common_keys(facts: DataFrame) -> list[str]:
    """The keys that hold more staged rows than a task's share, and perhaps a few others; fewer than the tasks, or about so."""
    share = max(1e-4, 1 / max(2, int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    found = facts.where(F.col("booking_id").isNotNull()).stat.freqItems(["booking_id"], share).first()
    return sorted(found[0] or [])


def with_order_chunks(variants: DataFrame, chunks: int | None = None, keys: list[str] | None = None) -> DataFrame:
    """Add ``_chunk``: consecutive ranges of batch order holding about equal numbers of rows.

    The chunk grows with the batch's order (its first order field), so
    chunks are ordered like the batches they hold.  If ``keys`` are given, all
    rows of any other key are in chunk 0.
    """
    if keys is not None:
        if not keys:
            return variants.withColumn("_chunk", F.lit(0))
        chunked = with_order_chunks(variants, chunks)
        return chunked.withColumn("_chunk", F.when(F.col("booking_id").isin(keys), F.col("_chunk")).otherwise(0))
    spark = variants.sparkSession
    chunks = chunks or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    first = variants.schema[ORDER].dataType.fields[0].name
    at = F.unix_micros(F.col(ORDER).getField(first)).cast("double")
    cuts = []
    if chunks > 1:
        qs = variants.select(at.alias("_t")).approxQuantile("_t", [i / chunks for i in range(1, chunks)], 0.001)
        cuts = sorted(set(q for q in qs if q is not None))
    return variants.withColumn("_chunk", bucket_index(at, cuts))


def prefix_state(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per row, over the same key's rows earlier in batch order: the last full staged value
    ``_prev``, the bounds ``_min_s``/``_max_s``/``_min_r``/``_max_r`` of full staged values,
    and ``_applied_before`` (an applied batch staged the key).

    ``rows`` has booking_id, the order key, ``_chunk``, ``_eff`` (the full staged value of an
    applied batch, else NULL) and ``_applied``.  The scan runs in two levels so that a key
    staged by very many batches is spread over its chunks: totals per (key, chunk), an
    exclusive prefix over a key's chunks (at most one row per chunk), then a window within
    each (key, chunk).  If ``keys`` are given, only they have several chunks, and only their
    totals are needed.
    """
    latest = F.max(F.when(F.col("_eff").isNotNull(), F.struct(F.col(ORDER).alias("o"), F.col("_eff").alias("e"))))
    spread = rows if keys is None else rows.where(F.col("booking_id").isin(keys) if keys else F.lit(False))
    totals = spread.groupBy(*SPOT).agg(
        latest.alias("_c_last"),
        F.min("_eff.status").alias("_c_min_s"), F.max("_eff.status").alias("_c_max_s"),
        F.min("_eff.revenue").alias("_c_min_r"), F.max("_eff.revenue").alias("_c_max_r"),
        F.bool_or("_applied").alias("_c_applied"))
    before = Window.partitionBy("booking_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_prefix = totals.select(
        "booking_id", "_chunk",
        F.max("_c_last").over(before).alias("_p_last"),
        F.min("_c_min_s").over(before).alias("_p_min_s"), F.max("_c_max_s").over(before).alias("_p_max_s"),
        F.min("_c_min_r").over(before).alias("_p_min_r"), F.max("_c_max_r").over(before).alias("_p_max_r"),
        F.bool_or("_c_applied").over(before).alias("_p_applied"))
    w = Window.partitionBy("booking_id", "_chunk").orderBy(ORDER).rowsBetween(Window.unboundedPreceding, -1)
    local = (rows.join(chunk_prefix, list(SPOT), "left")
             .withColumn("_l_last", F.last("_eff", ignorenulls=True).over(w))
             .withColumn("_l_min_s", F.min("_eff.status").over(w))
             .withColumn("_l_max_s", F.max("_eff.status").over(w))
             .withColumn("_l_min_r", F.min("_eff.revenue").over(w))
             .withColumn("_l_max_r", F.max("_eff.revenue").over(w))
             .withColumn("_l_applied", F.bool_or("_applied").over(w)))
    return local.select(
        *rows.columns,
        F.coalesce(F.col("_l_last"), F.col("_p_last.e")).alias("_prev"),
        F.least("_l_min_s", "_p_min_s").alias("_min_s"), F.greatest("_l_max_s", "_p_max_s").alias("_max_s"),
        F.least("_l_min_r", "_p_min_r").alias("_min_r"), F.greatest("_l_max_r", "_p_max_r").alias("_max_r"),
        (F.coalesce("_l_applied", F.lit(False)) | F.coalesce("_p_applied", F.lit(False))).alias("_applied_before"))


class BatchJudge:
    """Judges every batch at once, given which earlier batches were applied.

    With no batch applied this is "each batch against the stored tables
    alone".  Given the batches assumed applied, the state a batch sees for a
    key is the last applied full (non-NULL) status and revenue staged for it
    in an earlier batch, else the stored rows; a key inserted by an applied
    batch is stored from then on.
    """

    def __init__(self, staged: DataFrame, stored: DataFrame, lodgings: DataFrame, customers: DataFrame):
        # The staged facts and the stored rows of staged keys are checkpointed: the rounds reuse
        # them, and the stored rows must not be read again once a load starts rewriting months.
        # Everything else is a small aggregate of those two, cached.
        self.facts = staged_facts(staged, lodgings, customers).checkpoint()
        sifted = with_possible_match(stored.select("booking_id", "status", "revenue", "check_in_date"), self.facts, "booking_id")
        self.touched = stored_for_staged(sifted.where("_possible").drop("_possible"), self.facts).checkpoint()
        self.common = common_keys(self.facts)
        # Staged rows and what is stored for their keys lie together, so a round moves neither.
        self.variants = (staged_variants(with_order_chunks(self.facts, keys=self.common))
                         .join(self._stored_values(), list(SPOT), "left").persist())
        self.batches = self.facts.groupBy("batch_id", ORDER).agg(
            F.count(F.lit(1)).alias("staged"),
            F.bool_or("_too_long").alias("too_long")).persist()
        nk = self.facts.where(F.col("booking_id").isNull())
        self.null_key = nk.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("_null_rows"),
            F.bool_or(bad_status()).alias("_nk_bad_status"),
            F.bool_or(negative()).alias("_nk_negative"),
            F.bool_or("_bad_stay").alias("_nk_bad_stay"),
            F.bool_or("_unknown_property").alias("_nk_unknown_property"),
            F.bool_or("_unknown_customer").alias("_nk_unknown_customer")).persist()

    def release(self) -> None:
        for df in (self.variants, self.batches, self.null_key):
            df.unpersist()

    def _stored_values(self) -> DataFrame:
        """Per staged key that is stored: its different statuses and revenues with their row counts, for each of its chunks."""
        values = (self.touched.groupBy("booking_id", "status", "revenue").agg(F.count(F.lit(1)).alias("rows"))
                  .groupBy("booking_id").agg(F.collect_list(F.struct("status", "revenue", "rows")).alias("_values")))
        if not self.common:
            return values.withColumn("_chunk", F.lit(0))
        chunks = F.sequence(F.lit(0), F.lit(int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
        return values.withColumn("_chunk", F.explode(F.when(F.col("booking_id").isin(self.common), chunks).otherwise(F.array(F.lit(0)))))

    # --- state a batch sees -------------------------------------------------

    def judged_variants(self, applied: DataFrame | None) -> DataFrame:
        """Variant rows with: new or stored, whether they write, and how many stored rows they change.

        The state a variant row sees comes from the rows before it for the same
        key in batch order: an applied batch stages exactly one value per key
        (a key staged with differing values is rejected or fails), so a prefix
        window over the variant rows keyed by booking_id gives the last full
        staged value, the bounds of all of them, and whether the key was
        staged by an applied batch (so is stored by now).  Rows of the same
        non-applied batch contribute nothing to those aggregates.
        """
        v = self.variants
        if applied is None:
            v = v.withColumn("_applied", F.lit(False))
        else:
            v = (v.join(applied.select("batch_id", "_applied"), "batch_id", "left")
                 .withColumn("_applied", F.coalesce("_applied", F.lit(False))))
        eff = F.when(F.col("_applied") & (F.col("_variants") == 1) & F.col("status").isNotNull()
                     & F.col("revenue").isNotNull(), F.struct("status", "revenue"))
        # a key inserted by an earlier batch has no stored values and holds that batch's (full) values
        none = F.array(F.struct(*(F.lit(None).cast(v.schema[c].dataType).alias(c) for c in ("status", "revenue")), F.lit(None).cast("long").alias("rows")))
        state = (prefix_state(v.withColumn("_eff", eff), self.common)
                 .withColumn("_stored", F.col("_values").isNotNull() | F.col("_applied_before")))

        def changes(value: Column) -> Column:
            """Whether the batch changes stored rows of this value, moved on to the last full value or still as stored."""
            use_prev = value["rows"].isNull() | updated_by(value["status"], value["revenue"], "_min_s", "_max_s", "_min_r", "_max_r")
            return F.col("_stored") & differs(*(F.when(use_prev, F.col("_prev")[c]).otherwise(value[c]) for c in ("status", "revenue")),
                                              F.col("status"), F.col("revenue"))

        judged = state.withColumn("_changed", F.filter(F.coalesce("_values", none), changes)).withColumns({
            "_writes": F.size("_changed") > 0,
            "_changes": F.aggregate("_changed", F.lit(0).cast("long"), lambda n, value: n + F.coalesce(value["rows"], F.lit(1)))})
        keep = [c for c in self.variants.columns if c != "_values"]
        new = ~F.col("_stored")
        written = new | F.col("_writes")
        single = F.col("_variants") == 1
        return judged.select(
            *keep, "_applied", "_writes",
            new.alias("_new"),
            ((new & F.col("_any_null")) | (~new & F.col("_writes")
                                            & (F.col("status").isNull() | F.col("revenue").isNull()))
             ).alias("null_write"),
            (new & (F.col("_key_rows") >= 2)).alias("duplicate_insert"),
            (written & bad_status()).alias("bad_status"),
            (written & negative()).alias("negative_revenue"),
            (new & F.col("_bad_stay")).alias("bad_stay"),
            (new & F.col("_unknown_property")).alias("unknown_property"),
            (new & F.col("_unknown_customer")).alias("unknown_customer"),
            (~new & ~single).alias("conflicting_repeat"),
            F.when(new, F.col("_n")).otherwise(F.lit(0)).alias("_inserted"),
            F.when(~new & single & F.col("_writes"), F.col("_changes")).otherwise(F.lit(0)).alias("_updated"))

    def judge(self, applied: DataFrame | None = None) -> DataFrame:
        """One row per batch: batch_id, order, ok, failed, reasons, staged, would-update, would-insert."""
        jv = self.judged_variants(applied)
        per_batch = jv.groupBy("batch_id").agg(
            *[F.bool_or(r).alias(r) for r in ("null_write", "duplicate_insert") + REJECTING_RULES],
            F.sum("_inserted").alias("_ins"), F.sum("_updated").alias("_upd"))
        b = (self.batches.join(per_batch, "batch_id", "left").join(self.null_key, "batch_id", "left"))
        has_null_key = F.coalesce(F.col("_null_rows"), F.lit(0)) > 0

        def flag(name: str, null_key_flag: str | None = None) -> Column:
            f = F.coalesce(F.col(name), F.lit(False))
            if null_key_flag:
                f = f | F.coalesce(F.col(null_key_flag), F.lit(False))
            return f

        flags = {
            "null_write": flag("null_write") | has_null_key,
            "duplicate_insert": flag("duplicate_insert"),
            "too_long": F.col("too_long"),
            "bad_status": flag("bad_status", "_nk_bad_status"),
            "negative_revenue": flag("negative_revenue", "_nk_negative"),
            "bad_stay": flag("bad_stay", "_nk_bad_stay"),
            "unknown_property": flag("unknown_property", "_nk_unknown_property"),
            "unknown_customer": flag("unknown_customer", "_nk_unknown_customer"),
            "conflicting_repeat": flag("conflicting_repeat"),
        }
        failed = _any([flags[r] for r in FAILING_RULES])
        rejected = _any([flags[r] for r in REJECTING_RULES])
        return b.select(
            "batch_id", ORDER,
            (~failed & ~rejected).alias("_ok"),
            failed.alias("_failed"),
            reasons(*[(flags[r], r) for r in sorted(flags)]).alias("reasons"),
            F.col("staged").cast("long").alias("staged"),
            F.coalesce("_upd", F.lit(0)).cast("long").alias("_would_update"),
            (F.coalesce("_ins", F.lit(0)) + F.coalesce("_null_rows", F.lit(0))).cast("long").alias("_would_insert"))


def outcome_label(ok: Column, failed: Column, applied_word: str) -> Column:
    return F.when(failed, F.lit("failed")).when(ok, F.lit(applied_word)).otherwise(F.lit("rejected"))


# --- Views of each batch against the stored tables alone --------------------

def classify_changes(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """batch_id, booking_id, status, revenue, change ('new', 'changed' or 'unchanged') per staged row."""
    values = (stored_for_staged(stored, staged)
              .groupBy("booking_id", "status", "revenue").agg(F.lit(True).alias("_known"))
              .select("booking_id", F.col("status").alias("_cs"), F.col("revenue").alias("_cr"), "_known"))
    rows = (staged.select("batch_id", "booking_id", "status", "revenue")
            .withColumn("_row", F.monotonically_increasing_id()))
    judged = (rows.join(values, "booking_id", "left")
              .groupBy("_row", "batch_id", "booking_id", "status", "revenue")
              .agg(F.bool_or("_known").alias("_known"),
                   F.bool_or(differs(F.col("_cs"), F.col("_cr"), F.col("status"), F.col("revenue")))
                   .alias("_changed")))
    return judged.select("batch_id", "booking_id", "status", "revenue",
                         F.when(F.col("_known").isNull(), F.lit("new"))
                         .when(F.col("_changed"), F.lit("changed"))
                         .otherwise(F.lit("unchanged")).alias("change"))


def update_changed(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rows each batch would change: batch_id, booking_id, old and new status and revenue."""
    facts = staged.select("batch_id", "booking_id", "status", "revenue").where(F.col("booking_id").isNotNull())
    variants = facts.groupBy("batch_id", "booking_id", "status", "revenue").count()
    single = (variants.withColumn("_variants", F.count(F.lit(1)).over(Window.partitionBy("batch_id", "booking_id")))
              .where(F.col("_variants") == 1))
    old = stored_for_staged(stored, staged).select(
        "booking_id", F.col("status").alias("old_status"), F.col("revenue").alias("old_revenue"))
    return (single.join(old, "booking_id")
            .where(differs(F.col("old_status"), F.col("old_revenue"), F.col("status"), F.col("revenue")))
            .select("batch_id", "booking_id", "old_status", "old_revenue", "status", "revenue"))


def insert_new_bookings(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Staged rows each batch would insert: NULL or unknown keys, repeats kept."""
    keys = stored_for_staged(stored, staged).select("booking_id").distinct()
    return (staged.join(keys, "booking_id", "left_anti")
            .select("batch_id", *BATCH_COLUMNS))


def load_metrics(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """batch_id, staged, updated, inserted per batch, each judged against the stored table alone."""
    staged_n = staged.groupBy("batch_id").agg(F.count(F.lit(1)).alias("staged"))
    updated = update_changed(staged, stored).groupBy("batch_id").agg(F.count(F.lit(1)).alias("_u"))
    inserted = insert_new_bookings(staged, stored).groupBy("batch_id").agg(F.count(F.lit(1)).alias("_i"))
    return (staged_n.join(updated, "batch_id", "left").join(inserted, "batch_id", "left")
            .select("batch_id", F.col("staged").cast("long"),
                    F.coalesce("_u", F.lit(0)).cast("long").alias("updated"),
                    F.coalesce("_i", F.lit(0)).cast("long").alias("inserted")))


def lookup_bookings(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Stored status, revenue and stamps of every booking named in the batches."""
    return (stored_for_staged(stored, staged)
            .select("booking_id", "status", "revenue", "created_at", "updated_at"))


def audit_rows(staged: DataFrame, loaded_at: Column) -> DataFrame:
    """Every staged row as an audit row: the eight columns, loaded_at and batch_id."""
    return staged.select(*BATCH_COLUMNS, loaded_at.cast("timestamp").alias("loaded_at"), "batch_id")


def row_faults(rows: DataFrame, lodgings: DataFrame, customers: DataFrame) -> tuple[DataFrame, list[tuple[Column, str]]]:
    """``rows`` with their known references, and every declared rule that one booking row can break on its own."""
    props = _known_ids(lodgings, "property_id", "_pid").withColumn("_pk", F.lit(True))
    custs = _known_ids(customers, "customer_id", "_cid").withColumn("_ck", F.lit(True))
    joined = (rows.join(props, rows["property_id"] == props["_pid"], "left")
              .join(custs, rows["customer_id"] == custs["_cid"], "left"))
    return joined, ([(F.col(c).isNull(), f"not_null:{c}") for c in BATCH_COLUMNS]
                    + [(bad_status(), "allowed:status"), (negative(), "range:revenue"), (bad_stay(), "stay_dates")]
                    + [(too_long(c), f"length:{c}") for c in LIMITED_BATCH_COLUMNS]
                    + [(F.col("property_id").isNotNull() & F.col("_pk").isNull(), "reference:property_id"),
                       (F.col("customer_id").isNotNull() & F.col("_ck").isNull(), "reference:customer_id")])


def quarantine_reasons(staged: DataFrame, lodgings: DataFrame, customers: DataFrame,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged rows, with any ``keep`` columns, the sorted ``reasons`` to hold them back, and ``accepted`` when none."""
    # rows without a key never conflict; their other columns spread them over tasks
    w = Window.partitionBy("batch_id", "booking_id", F.when(F.col("booking_id").isNull(), F.xxhash64(*(staged[c] for c in BATCH_COLUMNS))))
    v = F.struct("status", "revenue")
    joined, faults = row_faults(staged, lodgings, customers)
    rows = joined.withColumn("_conflict", F.col("booking_id").isNotNull() & ~F.min(v).over(w).eqNullSafe(F.max(v).over(w)))
    out = rows.select("batch_id", *BATCH_COLUMNS, *keep, reasons(*faults, (F.col("_conflict"), "conflict")).alias("reasons"))
    return out.withColumn("accepted", F.size("reasons") == 0)


def repaired_spelling(staged: DataFrame) -> DataFrame:
    """Staged rows without outer spaces in ids and status, with the status in lower case and its declared spelling.

    Missing values and all other columns stay as they are; repairing twice changes nothing more.
    """
    ids = {c: F.trim(c) for c in LIMITED_BATCH_COLUMNS}
    return staged.withColumns(ids | {"status": normalized_status(F.lower(F.trim("status")))})
