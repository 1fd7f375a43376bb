"""Stored tables and the jobs that change them.

Layout under one store folder (on shared storage):

* ``bookings/`` - the fact table, partitioned by ``check_in_month`` (yyyy-MM) and
  ``booking_bucket`` (a hash of booking_id; the bucket count, kept in the hidden
  ``bookings/_layout``, is chosen when the table is written so that a partition
  holds a few million rows);
* ``audit/`` - every staged row of every applied batch, partitioned by ``batch_id``;
* ``load_log/`` - one row per processed batch: outcome and counts (append only);
* ``published/`` - ids of attempts whose rewritten partitions are published;
* ``runs/<attempt>/bookings`` and ``audit`` - the new contents of the partitions an
  attempt rewrites, dropped once they are published;
* ``month_totals/`` - completed bookings and revenue per property, partitioned by check-in month;
  publishing a load renews only the months that it wrote to;
* ``property_kpis/`` - the per-property KPI table, replaced on each refresh;
* ``quarantine/`` - staged rows held back with their reasons, and since when they are released, if they are;
* ``invalid_bookings/`` - stored rows that a repair took out of the fact table, with their reasons;
* ``replays/`` and ``replays_done/`` - what each replay of quarantined rows decided, and the replays that are finished.

A load never rewrites the whole fact table.  A booking's check-in date and id
never change, so a load touches only the (month, bucket) partitions of the
rows it updates or inserts; the date span is fixed while data grows, so the
buckets keep those partitions small.  They are written first to the run's own folder, the
batch outcomes are logged (the commit point), and then the partitions are
published with dynamic partition overwrite.  A run that stops after logging
is finished on the next run by publishing its folder again; a run that stops
before logging left the fact table as it was, and its batches are simply
loaded again.  Every attempt has a folder of its own, named in its log rows, so
nothing that an earlier attempt left behind is ever published.
"""

from __future__ import annotations

import datetime as dt
import math
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgewise.functions.columns import differs_from, is_status, month_text, reasons, sum_where
from lodgewise.operators.changes import ORDER, BatchJudge, audit_rows, repaired_spelling, row_faults
from lodgewise.operators.sieve import with_possible_match
from lodgewise.operators.upsert import (apply_to_stored, batch_results, inserted_bookings, key_effects,
                                        resolve)
from lodgewise.schemas import AUDIT_DDL, BATCH_DDL, BOOKINGS

BOOKINGS_TABLE_DDL = BOOKINGS.ddl() + ", check_in_month string, booking_bucket int"
PARTITION_COLUMNS = ("check_in_month", "booking_bucket")
# Target size of one (month, bucket) partition of the fact table.
ROWS_PER_PARTITION = 4_000_000
# Most rows of one file. A load reads whole files, sorts what a task has read and writes it again; Spark gives a task
# fewer rows in small files than in large ones, so that they fit its memory however large the table is.
ROWS_PER_FILE = 100_000
LOG_DDL = ("run_id string, batch_id string, outcome string, staged bigint, updated bigint, "
           "inserted bigint, loaded_at timestamp, elapsed_seconds double")
QUARANTINE_DDL = (f"{BATCH_DDL}, sent_at timestamp, reasons array<string>, held_at timestamp, released_at timestamp, "
                  "released_by string, batch_id string")
INVALID_DDL = f"{BOOKINGS.ddl()}, reasons array<string>, held_at timestamp, repair_id string"
REPLAY_DDL = f"{QUARANTINE_DDL}, reasons_before array<string>, replay_id string"
MONTH_TOTALS_DDL = "property_id string, completed_bookings bigint, total_revenue decimal(22,2), check_in_month string"
KPI_DDL = ("property_id string, property_name string, property_type string, location string, "
           "completed_bookings bigint, total_revenue decimal(22,2), computed_at timestamp")


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet dataset has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


class BookingStore:
    """The folders of one booking store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bookings = f"{self.root}/bookings"
        self.audit = f"{self.root}/audit"
        self.log = f"{self.root}/load_log"
        self.published = f"{self.root}/published"
        self.runs = f"{self.root}/runs"
        self.month_totals = f"{self.root}/month_totals"
        self.kpis = f"{self.root}/property_kpis"
        self.quarantine = f"{self.root}/quarantine"
        self.invalid = f"{self.root}/invalid_bookings"
        self.replays = f"{self.root}/replays"
        self.replays_done = f"{self.root}/replays_done"

    def run_folder(self, attempt: str) -> str:
        return f"{self.runs}/{attempt}/bookings"

    def run_audit(self, attempt: str) -> str:
        return f"{self.runs}/{attempt}/audit"

    def run_repair(self, attempt: str) -> str:
        return f"{self.runs}/{attempt}/repaired"

    def run_invalid(self, attempt: str) -> str:
        return f"{self.runs}/{attempt}/invalid"

    def read_bookings(self) -> DataFrame:
        """The stored bookings with check_in_month (the bucket is a storage detail)."""
        return self.read_partitions().drop("booking_bucket")

    def read_partitions(self) -> DataFrame:
        return self.spark.read.schema(BOOKINGS_TABLE_DDL).parquet(self.bookings)

    def buckets(self) -> int:
        """The fact table's bucket count, fixed when the table was written."""
        layout = f"{self.bookings}/_layout"
        if not table_exists(self.spark, layout):
            return 1
        return int(self.spark.read.parquet(layout).first()["buckets"])

    def read_audit(self) -> DataFrame:
        if not table_exists(self.spark, self.audit):
            return self.spark.createDataFrame([], AUDIT_DDL)
        return self.spark.read.schema(AUDIT_DDL).parquet(self.audit)

    def read_log(self) -> DataFrame:
        if not table_exists(self.spark, self.log):
            return self.spark.createDataFrame([], LOG_DDL)
        return self.spark.read.schema(LOG_DDL).parquet(self.log)

    def read_published(self) -> DataFrame:
        if not table_exists(self.spark, self.published):
            return self.spark.createDataFrame([], "run_id string")
        return self.spark.read.schema("run_id string").parquet(self.published)

    def read_quarantine(self) -> DataFrame:
        """Quarantined change rows; those with ``released_at`` have been repaired and loaded since."""
        return self._read(self.quarantine, QUARANTINE_DDL)

    def read_invalid(self) -> DataFrame:
        """Bookings that repairs took out of the fact table, as repaired, with the rules that they still break."""
        return self._read(self.invalid, INVALID_DDL)

    def _read(self, path: str, ddl: str) -> DataFrame:
        """The dataset at ``path``, or no rows if none has been written."""
        if not table_exists(self.spark, path):
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).parquet(path)

    def read_month_totals(self) -> DataFrame:
        """Completed bookings and revenue per property and check-in month, built if this store has none yet."""
        if not table_exists(self.spark, self.month_totals):
            renew_month_totals(self)
        return self.spark.read.schema(MONTH_TOTALS_DDL).parquet(self.month_totals)

    def read_kpis(self) -> DataFrame:
        return self.spark.read.schema(KPI_DDL).parquet(self.kpis)


def booking_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col("booking_id")), F.lit(buckets)).cast("int")


def with_partition_columns(df: DataFrame, buckets: int) -> DataFrame:
    return (df.withColumn("check_in_month", month_text("check_in_date"))
            .withColumn("booking_bucket", booking_bucket(buckets)))


def _partition_layout(df: DataFrame) -> DataFrame:
    """Rows range-partitioned by (month, bucket, booking id) and sorted, so each task writes few
    files and files are ordered by key (row-group statistics then skip on booking_id)."""
    return (df.repartitionByRange(*PARTITION_COLUMNS, "booking_id")
            .sortWithinPartitions(*PARTITION_COLUMNS, "booking_id"))


def write_bookings_table(bookings: DataFrame, path: str, buckets: int | None = None) -> int:
    """Store bookings partitioned by check-in month and booking bucket, replacing ``path``.

    Without ``buckets``, one pass over the input counts rows and months and
    picks enough buckets for about ROWS_PER_PARTITION rows per partition.
    Returns the bucket count, which is also stored beside the data.
    """
    spark = bookings.sparkSession
    if buckets is None:
        stats = bookings.agg(F.count(F.lit(1)).alias("rows"),
                             F.count_distinct(month_text("check_in_date")).alias("months")).first()
        buckets = max(1, math.ceil(stats["rows"] / (max(1, stats["months"]) * ROWS_PER_PARTITION)))
    out = with_partition_columns(bookings.select(*BOOKINGS.column_names), buckets)
    (_partition_layout(out).write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd")
     .option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(*PARTITION_COLUMNS).parquet(path))
    spark.createDataFrame([(buckets,)], "buckets int").write.mode("overwrite").parquet(f"{path}/_layout")
    return buckets


def _replace_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for, written by the tasks that hold them.

    Rows that lie together, as those read from a partitioned folder do, need no shuffle to give few files.
    """
    (df.sortWithinPartitions(*columns, "booking_id").write.mode("overwrite").option("compression", "zstd")
     .option("maxRecordsPerFile", ROWS_PER_FILE).option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path))


def month_totals(bookings: DataFrame) -> DataFrame:
    """Completed bookings and revenue of every property and check-in month with any booking; 0 where none is completed."""
    completed = is_status("status", "completed")
    return bookings.groupBy("property_id", month_text("check_in_date").alias("check_in_month")).agg(
        F.count_if(completed).alias("completed_bookings"),
        F.coalesce(sum_where(completed, "revenue"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"))


def renew_month_totals(store: BookingStore, written: DataFrame | None = None) -> None:
    """Store the totals of the months in ``written`` again, or of all months if it isn't given or none are stored yet.

    A month that holds bookings always has rows, so writing it replaces what it had.
    """
    bookings = store.read_bookings()
    some = written is not None and table_exists(store.spark, store.month_totals)
    if some:
        # a list of months, so that only their partitions are read
        months = [r["check_in_month"] for r in written.select("check_in_month").distinct().collect()]
        bookings = bookings.where(F.col("check_in_month").isin(months))
    (month_totals(bookings).repartitionByRange("check_in_month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if some else "static").partitionBy("check_in_month").parquet(store.month_totals))


def refresh_property_kpis(store: BookingStore, lodgings: DataFrame, as_of: dt.datetime,
                          bookings: DataFrame | None = None) -> DataFrame:
    """Replace the KPI table: per property, completed count and revenue, and the refresh time.

    The figures are summed from the store's monthly totals, so no bookings are
    read, unless other bookings are given.
    """
    months = store.read_month_totals() if bookings is None else month_totals(bookings)
    totals = months.groupBy("property_id").agg(F.sum("completed_bookings").alias("completed_bookings"), F.sum("total_revenue").alias("total_revenue"))
    kpis = lodgings.select("property_id", "property_name", "property_type", "location").join(totals, "property_id", "left").select(
        "property_id", "property_name", "property_type", "location", F.coalesce("completed_bookings", F.lit(0)).alias("completed_bookings"),
        F.coalesce("total_revenue", F.lit(0)).cast("decimal(22,2)").alias("total_revenue"), F.lit(as_of).cast("timestamp").alias("computed_at"))
    kpis.write.mode("overwrite").parquet(store.kpis)
    return store.read_kpis()


def compare_month_totals(before: DataFrame, after: DataFrame, lodgings: DataFrame) -> DataFrame:
    """Totals per known property and month after loads beside those before, where there is or was a completed booking."""
    old = before.withColumnsRenamed({"completed_bookings": "completed_before", "total_revenue": "revenue_before"})
    both = after.join(old, ["property_id", "check_in_month"], "full").join(lodgings.select("property_id"), "property_id", "left_semi")
    figures = ("completed_bookings", "total_revenue", "completed_before", "revenue_before")
    types = ("long", "decimal(22,2)") * 2
    return both.select("property_id", "check_in_month", *(F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in zip(figures, types, strict=True))
                       ).where((F.col("completed_bookings") > 0) | (F.col("completed_before") > 0))


def _finish_pending_runs(store: BookingStore) -> int:
    """Publish the partitions of runs that logged their batches but stopped before publishing.

    Returns how many runs it published.
    """
    spark = store.spark
    if not table_exists(spark, store.log):
        return 0
    pending = [r["run_id"] for r in
               store.read_log().select("run_id").distinct()
               .join(store.read_published(), "run_id", "left_anti").collect()]
    for attempt in pending:
        _publish(store, attempt)
    return len(pending)


def write_audit(audit: DataFrame, path: str) -> None:
    """Audit rows partitioned by batch; large batches are spread over tasks, small ones share one."""
    (audit.repartitionByRange("batch_id", "booking_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _publish(store: BookingStore, attempt: str) -> None:
    """Put an attempt's partitions in place and note it; repeating this changes nothing."""
    spark = store.spark
    if table_exists(spark, store.run_folder(attempt)):
        written = spark.read.schema(BOOKINGS_TABLE_DDL).parquet(store.run_folder(attempt))
        _replace_partitions(written, store.bookings, *PARTITION_COLUMNS)
        renew_month_totals(store, written)
    if table_exists(spark, store.run_audit(attempt)):
        _replace_partitions(spark.read.schema(AUDIT_DDL).parquet(store.run_audit(attempt)), store.audit, "batch_id")
    if table_exists(spark, store.run_repair(attempt)):
        (spark.read.schema(INVALID_DDL).parquet(store.run_invalid(attempt)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("repair_id").parquet(store.invalid))
        write_bookings_table(spark.read.schema(BOOKINGS.ddl()).parquet(store.run_repair(attempt)), store.bookings)
        renew_month_totals(store)
    spark.createDataFrame([(attempt,)], "run_id string").write.mode("append").parquet(store.published)


def _drop_run(store: BookingStore, attempt: str) -> None:
    """Delete the folder that this attempt wrote, now that its contents are published."""
    path = store.spark._jvm.org.apache.hadoop.fs.Path(f"{store.runs}/{attempt}")
    path.getFileSystem(store.spark._jsc.hadoopConfiguration()).delete(path, True)


def load_batches(store: BookingStore, staged: DataFrame, lodgings: DataFrame, customers: DataFrame,
                 as_of: dt.datetime | None = None, run_id: str | None = None,
                 settled: DataFrame | None = None, refresh_kpis: bool = True,
                 stop_before_publish: bool = False) -> DataFrame:
    """Apply change batches in order, each all-or-nothing, and return their outcomes.

    ``run_id`` labels the run and may repeat.  ``staged`` holds batch_id, the order column ``_order`` (see
    :func:`lodgewise.operators.changes.with_batch_order`) and the eight
    booking columns.  ``settled`` lists batches whose outcome is known
    (batch_id, outcome, staged) - files that did not parse, or that hold no
    rows; they are logged and change nothing.  Batches already in the load log are skipped,
    so a rerun neither loses nor repeats one.  Returns batch_id, outcome,
    staged, updated, inserted for the batches this run processed.
    """
    spark = store.spark
    as_of = as_of or now_utc()
    began = time.monotonic()
    attempt = "-".join(filter(None, [run_id, uuid.uuid4().hex]))
    stamp = F.lit(as_of).cast("timestamp")
    finished = _finish_pending_runs(store)

    done = store.read_log().select("batch_id").distinct()
    staged = staged.join(done, "batch_id", "left_anti")
    if settled is not None:
        settled = settled.join(done, "batch_id", "left_anti")
    if staged.isEmpty() and (settled is None or settled.isEmpty()):
        # Every batch is logged already (a rerun or a restart): nothing to judge or write.
        if refresh_kpis and (finished or not table_exists(spark, store.kpis)):
            refresh_property_kpis(store, lodgings, as_of)
        return spark.createDataFrame([], "batch_id string, outcome string, staged bigint, updated bigint, "
                                         "inserted bigint")
    stored = store.read_bookings()

    judge = BatchJudge(staged, stored.drop("check_in_month"), lodgings, customers)
    final = resolve(judge)
    results = batch_results(final).drop(ORDER)
    if settled is not None:
        results = results.unionByName(settled.select(
            "batch_id", "outcome", F.col("staged").cast("long"),
            F.lit(0).cast("long").alias("updated"), F.lit(0).cast("long").alias("inserted")))
    results = results.checkpoint()

    keys, inserted = key_effects(judge, final)
    keys = keys.checkpoint()
    new_rows = inserted_bookings(inserted, keys, stamp).checkpoint()
    buckets = store.buckets()
    part = [month_text("check_in_date").alias("check_in_month"), booking_bucket(buckets).alias("booking_bucket")]
    # what happens to a booking, in each partition that holds it
    effects = judge.touched.select("booking_id", *part).distinct().join(keys, "booking_id").checkpoint()
    changed = effects.select(*PARTITION_COLUMNS).union(new_rows.select(*part)).distinct().checkpoint()
    if not changed.isEmpty():
        # joined on the partition columns, so partitions that no batch touches are not read; there are few, whatever they hold
        current = store.read_partitions().join(F.broadcast(changed), list(PARTITION_COLUMNS), "left_semi")
        # only rows that a batch may have changed are moved to its effects; all others are written where they are read
        sifted = with_possible_match(current, effects, "booking_id")
        moved = sifted.where("_possible").drop("_possible").unionByName(with_partition_columns(new_rows, buckets))
        rewritten = apply_to_stored(moved, effects, stamp, PARTITION_COLUMNS)
        _replace_partitions(rewritten.unionByName(sifted.where(~F.col("_possible")).drop("_possible")), store.run_folder(attempt), *PARTITION_COLUMNS)

    applied = results.where(F.col("outcome") == "applied").select("batch_id")
    # rows of a batch lie together, but only the audit table itself has a folder for every batch
    audited = audit_rows(judge.facts.join(applied, "batch_id", "left_semi"), stamp)
    audited.repartitionByRange("batch_id", "booking_id").write.parquet(store.run_audit(attempt))
    judge.release()
    final.unpersist()

    (results.select(F.lit(attempt).alias("run_id"), "batch_id", "outcome", "staged", "updated", "inserted",
                    stamp.alias("loaded_at"), F.lit(time.monotonic() - began).alias("elapsed_seconds"))
     .write.mode("append").parquet(store.log))
    if stop_before_publish:
        return results.select("batch_id", "outcome", "staged", "updated", "inserted")

    _publish(store, attempt)
    _drop_run(store, attempt)
    if refresh_kpis:
        refresh_property_kpis(store, lodgings, as_of)
    return results.select("batch_id", "outcome", "staged", "updated", "inserted")


def judged_bookings(bookings: DataFrame, lodgings: DataFrame, customers: DataFrame) -> DataFrame:
    """Bookings with repaired spelling and the ``reasons`` why they are still invalid, if they are."""
    joined, faults = row_faults(repaired_spelling(bookings.select(*BOOKINGS.column_names)), lodgings, customers)
    return joined.select(*BOOKINGS.column_names, reasons(*faults).alias("reasons"))


def last_valid(judged: DataFrame) -> DataFrame:
    """One valid row per booking: the one updated last; ties go to the one created last, then to the greatest values."""
    ranked = ["updated_at", "created_at", "status", "revenue"]
    ranked += [c for c in BOOKINGS.column_names if c not in (*ranked, "booking_id")]
    last = judged.where(F.size("reasons") == 0).groupBy("booking_id").agg(F.max(F.struct(*ranked)).alias("last"))
    return last.select("booking_id", "last.*").select(*BOOKINGS.column_names)


def repair_bookings(store: BookingStore, lodgings: DataFrame, customers: DataFrame, as_of: dt.datetime | None = None,
                    stop_before_publish: bool = False) -> DataFrame:
    """Replace the stored bookings by their valid rows, one per booking, and keep the others with their reasons.

    Works like a load: the new contents go to a folder of their own, a row in
    the load log (with the number of rows read) commits them, and a repair that
    stops after that is finished by the next load or repair.
    """
    spark = store.spark
    stamp = F.lit(as_of or now_utc()).cast("timestamp")
    began = time.monotonic()
    _finish_pending_runs(store)
    attempt = f"repair-{uuid.uuid4().hex}"
    stored = store.read_bookings()
    judged = judged_bookings(stored, lodgings, customers).persist()  # so that both parts come from one pass
    last_valid(judged).write.option("compression", "zstd").parquet(store.run_repair(attempt))
    judged.where(F.size("reasons") > 0).select("*", stamp.alias("held_at"), F.lit(attempt).alias("repair_id")).write.parquet(store.run_invalid(attempt))
    judged.unpersist()
    spark.createDataFrame([(attempt, attempt, "repaired", stored.count(), 0, 0, time.monotonic() - began)],
                          "run_id string, batch_id string, outcome string, staged bigint, updated bigint, inserted bigint, elapsed_seconds double"
                          ).withColumn("loaded_at", stamp).write.mode("append").parquet(store.log)
    if not stop_before_publish:
        _publish(store, attempt)
        _drop_run(store, attempt)
        refresh_property_kpis(store, lodgings, as_of or now_utc())
    return store.read_bookings()


def load_feeds(store: BookingStore, updates: DataFrame, lines: DataFrame, lodgings: DataFrame, customers: DataFrame) -> DataFrame:
    """Load change batches and landed files into one table in order of arrival; (name, arrived_at) of every load.

    Ties go by name.  Names must be unique over both feeds, since the load log tells loads apart by them.
    """
    from lodgewise.operators.changes import with_batch_order

    files, settled = file_batches(lines)
    columns = ["batch_id", "arrived_at", *BOOKINGS.column_names[:8]]
    staged = updates.withColumnRenamed("sent_at", "arrived_at").select(*columns).unionByName(
        files.withColumnRenamed("landed_at", "arrived_at").select(*columns))
    load_batches(store, with_batch_order(staged, "arrived_at"), lodgings, customers, settled=settled)
    return (updates.groupBy(F.col("batch_id").alias("name")).agg(F.min("sent_at").alias("arrived_at"))
            .unionByName(lines.groupBy(F.col("file_name").alias("name")).agg(F.min("landed_at").alias("arrived_at"))))


def booking_movements(before: DataFrame, applied: DataFrame) -> DataFrame:
    """What each applied load did to the bookings table: batch_id, and how much it added to the
    ``completed`` bookings and their ``revenue`` (less than 0 where it took some away).

    ``before`` is the table as it was before all loads; ``applied`` holds the
    staged rows of applied loads with their ``arrived_at``.  A stored row keeps
    its values until a load differs from them, and then follows every load that
    states both; a booking not stored before is added by the first load.
    """
    sent = (applied.where(F.col("status").isNotNull() & F.col("revenue").isNotNull())
            .select("booking_id", "arrived_at", "batch_id", "status", "revenue").distinct())
    held = (before.join(sent.select("booking_id").distinct(), "booking_id", "left_semi").groupBy("booking_id", "status", "revenue")
            .agg(F.count("*").alias("rows")).withColumnsRenamed({"status": "first_status", "revenue": "first_revenue"}))
    by_time = Window.partitionBy("booking_id", "first_status", "first_revenue").orderBy("arrived_at", "batch_id")
    moves = F.col("rows").isNull() | differs_from("first_status", "status") | differs_from("first_revenue", "revenue")
    followed = sent.join(held, "booking_id", "left").withColumn("moved", F.max(moves).over(by_time)).where("moved")

    def earned(status: str, revenue: str) -> Column:
        done = is_status(status, "completed")
        return F.struct(done.cast("int").alias("n"), F.when(done, F.coalesce(revenue, F.lit(0))).otherwise(0).cast("decimal(12,2)").alias("amount"))

    now = earned("status", "revenue")
    steps = followed.select("batch_id", F.coalesce("rows", F.lit(1)).alias("rows"), now.alias("now"),
                            F.coalesce(F.lag(now).over(by_time), earned("first_status", "first_revenue")).alias("was"))
    return steps.groupBy("batch_id").agg(
        F.sum(F.col("rows") * (F.col("now.n") - F.col("was.n"))).alias("completed"),
        F.sum((F.col("rows").cast("decimal(10,0)") * (F.col("now.amount") - F.col("was.amount"))).cast("decimal(22,2)")).alias("revenue"))


def daily_loads(store: BookingStore, before: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Outcomes of all loads per day of arrival, and the totals of the bookings table after the day's last load.

    ``before`` is the table before the loads and ``arrivals`` holds the name and
    arrival of each.  The totals follow from what each load changed, so the
    table isn't read again for every day.
    """
    loads = arrivals.join(store.read_log().withColumnRenamed("batch_id", "name"), "name")
    applied = store.read_audit().join(arrivals.withColumnRenamed("name", "batch_id"), "batch_id")
    changes = booking_movements(before, applied).withColumnRenamed("batch_id", "name")
    counts = [F.count_if(F.col("outcome") == o).alias(o) for o in ("applied", "rejected", "failed")]
    days = loads.join(changes, "name", "left").groupBy(F.to_date("arrived_at").alias("load_date")).agg(
        *counts, F.sum("updated").alias("updated"), F.sum("inserted").alias("inserted"), F.sum("inserted").alias("rows"),
        F.coalesce(F.sum("completed"), F.lit(0)).alias("completed"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    done = is_status("status", "completed")
    first = before.agg(F.count("*").alias("rows"), F.count_if(done).alias("completed"), F.coalesce(sum_where(done, "revenue"), F.lit(0)).alias("revenue"))
    # one row per calendar day and one for the start, so a single window holds few rows
    so_far = Window.orderBy(F.col("load_date").asc_nulls_first())
    return days.unionByName(first, allowMissingColumns=True).select(
        "load_date", "applied", "rejected", "failed", "updated", "inserted", F.sum("rows").over(so_far).alias("total_bookings"),
        F.sum("completed").over(so_far).alias("completed_bookings"),
        F.sum("revenue").over(so_far).cast("decimal(22,2)").alias("realised_revenue")).where(F.col("load_date").isNotNull())


def validate_batches(staged: DataFrame, stored: DataFrame, lodgings: DataFrame,
                     customers: DataFrame) -> DataFrame:
    """batch_id, outcome (accepted, rejected, failed) and reasons, each against the stored tables alone."""
    judged = BatchJudge(staged, stored, lodgings, customers).judge(None)
    return judged.select(
        "batch_id",
        F.when(F.col("_failed"), F.lit("failed")).when(F.col("_ok"), F.lit("accepted"))
        .otherwise(F.lit("rejected")).alias("outcome"),
        "reasons")


def file_batches(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed files as change batches named by file: (typed rows of files that parse, all other files).

    A file fails whole if any data line has other than eight fields or a
    value that does not type.  The first frame holds batch_id (the file
    name), the order key (landing time, then name) and the eight columns; the
    second holds batch_id, outcome and staged (data lines): failing files, and
    files with a header alone, which apply without changing anything.
    """
    from lodgewise.operators.changes import with_batch_order
    from lodgewise.sources.landed import cast_booking_rows, read_booking_lines

    typed = cast_booking_rows(read_booking_lines(lines))
    per_file = typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("staged"),
        F.bool_or(F.size("cast_errors") > 0).alias("_bad"))
    landed = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    good = (typed.join(per_file.where(~F.col("_bad")), "file_name", "left_semi")
            .join(landed, "file_name")
            .select(F.col("file_name").alias("batch_id"), "landed_at", *BOOKINGS.column_names[:8]))
    settled = (landed.join(per_file, "file_name", "left").where(F.coalesce("_bad", F.lit(True)))
               .select(F.col("file_name").alias("batch_id"),
                       F.when(F.col("_bad"), "failed").otherwise("applied").alias("outcome"),
                       F.coalesce("staged", F.lit(0)).alias("staged")))
    return with_batch_order(good, "landed_at"), settled


def ingest_files(store: BookingStore, lines: DataFrame, lodgings: DataFrame, customers: DataFrame,
                 as_of: dt.datetime | None = None, run_id: str | None = None) -> DataFrame:
    """Load landed CSV files, each one all-or-nothing batch, in landing order; outcome per file."""
    staged, settled = file_batches(lines)
    return (load_batches(store, staged, lodgings, customers, as_of=as_of, run_id=run_id, settled=settled)
            .withColumnRenamed("batch_id", "file_name"))


def merge_partner_bookings(store: BookingStore, normalized: DataFrame,
                           as_of: dt.datetime | None = None) -> DataFrame:
    """Insert partner bookings whose id is not stored yet, one row per id; stored rows never change.

    The rows to insert are pinned (checkpointed) before they are appended, so
    what is returned is what was inserted.  A second run inserts nothing.
    """
    from lodgewise.operators.merge import insert_if_absent

    as_of = as_of or now_utc()
    one_per_id = insert_if_absent(store.read_bookings(), normalized.select(*BOOKINGS.column_names[:8]),
                                  "booking_id").checkpoint()
    stamp = F.lit(as_of).cast("timestamp")
    (_partition_layout(with_partition_columns(
        one_per_id.select("*", stamp.alias("created_at"), stamp.alias("updated_at")), store.buckets()))
     .write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(store.bookings))
    renew_month_totals(store, one_per_id.select(month_text("check_in_date").alias("check_in_month")))
    return one_per_id


def quarantine_batches(store: BookingStore, staged: DataFrame, lodgings: DataFrame, customers: DataFrame,
                       as_of: dt.datetime | None = None) -> DataFrame:
    """Hold back failing staged rows with their reasons; load the accepted rows as their batches.

    Returns every staged row's batch_id, booking_id, accepted flag and reasons.
    """
    from lodgewise.operators.changes import quarantine_reasons, with_batch_order

    as_of = as_of or now_utc()
    judged = quarantine_reasons(staged, lodgings, customers, keep=("sent_at",)).checkpoint()
    # a batch replaces its own quarantined rows, so a retry repeats none; once replayed, its rows stay as they are
    replayed = store.read_quarantine().where(F.col("released_at").isNotNull()).select("batch_id").distinct().checkpoint()
    _write_quarantine(judged.where(~F.col("accepted")).join(replayed, "batch_id", "left_anti").select(
        "*", F.lit(as_of).cast("timestamp").alias("held_at"), F.lit(None).cast("timestamp").alias("released_at"),
        F.lit(None).cast("string").alias("released_by")), store.quarantine)
    load_batches(store, with_batch_order(judged.where("accepted").select("batch_id", "sent_at", *BOOKINGS.column_names[:8]),
                                         "sent_at"), lodgings, customers, as_of=as_of)
    return judged.select("batch_id", "booking_id", "accepted", "reasons")


def _write_quarantine(rows: DataFrame, path: str) -> None:
    """Replace the quarantined rows of the batches in ``rows``."""
    columns = [f.name for f in StructType.fromDDL(QUARANTINE_DDL).fields]
    (rows.select(*columns).repartitionByRange("batch_id", "booking_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def replay_quarantined(store: BookingStore, staged: DataFrame, lodgings: DataFrame, customers: DataFrame,
                       as_of: dt.datetime | None = None) -> DataFrame:
    """Repair the spelling of quarantined rows, judge their batches again and load the rows that now pass.

    ``staged`` holds the change rows as sent; those accepted at first are judged
    again beside the repaired ones, since both can conflict.  The decisions are
    stored before anything is loaded, so a replay that stops is finished by the
    next one.  Released rows are loaded as batches of their own, named after
    their batch and the replay, and are marked in the quarantine table, so no
    replay loads them again; the others stay there with their new reasons.
    Returns the replayed rows with their reasons before and after.
    """
    from lodgewise.operators.changes import quarantine_reasons, repaired_spelling

    spark = store.spark
    done = store._read(store.replays_done, "replay_id string")
    for row in store._read(store.replays, REPLAY_DDL).select("replay_id").distinct().join(done, "replay_id", "left_anti").collect():
        _finish_replay(store, row["replay_id"], lodgings, customers)

    replay = uuid.uuid4().hex
    held = store.read_quarantine().where(F.col("released_at").isNull())
    batches = held.select("batch_id").distinct()
    accepted = quarantine_reasons(staged.join(batches, "batch_id", "left_semi"), lodgings, customers, keep=("sent_at",)).where("accepted")
    again = repaired_spelling(held.withColumnRenamed("reasons", "reasons_before")).unionByName(
        accepted.drop("reasons", "accepted"), allowMissingColumns=True)
    judged = (quarantine_reasons(again, lodgings, customers, keep=("sent_at", "held_at", "reasons_before"))
              .where(F.col("reasons_before").isNotNull()))
    stamp = F.lit(as_of or now_utc()).cast("timestamp")
    (judged.withColumns({"released_at": F.when(F.col("accepted"), stamp), "released_by": F.when(F.col("accepted"), replay),
                         "replay_id": F.lit(replay)}).drop("accepted")
    .write.mode("append").partitionBy("replay_id").parquet(store.replays))
    _finish_replay(store, replay, lodgings, customers)
    rows = spark.read.schema(REPLAY_DDL).parquet(store.replays).where(F.col("replay_id") == replay)
    return rows.select("batch_id", "booking_id", "status", "reasons_before", F.col("reasons").alias("reasons_after"),
                       F.col("released_at").isNotNull().alias("released"))


def _finish_replay(store: BookingStore, replay: str, lodgings: DataFrame, customers: DataFrame) -> None:
    """Load what a replay released and update the quarantine table; repeating this changes nothing."""
    from lodgewise.operators.changes import with_batch_order

    rows = store.spark.read.schema(REPLAY_DDL).parquet(store.replays).where(F.col("replay_id") == replay)
    released = rows.where(F.col("released_at").isNotNull()).withColumn("batch_id", F.concat_ws("/", "batch_id", "replay_id"))
    load_batches(store, with_batch_order(released.select("batch_id", "sent_at", *BOOKINGS.column_names[:8]), "sent_at"), lodgings, customers)
    # rows released by earlier replays lie in the same partitions and are written again with them
    earlier = store.read_quarantine().where(F.col("released_by") != replay).join(rows.select("batch_id").distinct(), "batch_id", "left_semi")
    _write_quarantine(rows.select(*earlier.columns).unionByName(earlier).checkpoint(), store.quarantine)
    store.spark.createDataFrame([(replay,)], "replay_id string").write.mode("append").parquet(store.replays_done)
