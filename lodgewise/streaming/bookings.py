"""Booking files loaded as they land, with Structured Streaming.

Landed lines arrive in a landing folder as Parquet (``file_name, landed_at,
line_no, line``), each landed file's lines in one write.  A file-source
stream with a checkpoint picks up new files; each micro-batch goes through
``foreachBatch``:

* :func:`start_booking_load` loads every file of the micro-batch as one
  all-or-nothing batch, in landing order, exactly as a batch ingest does.
  ``foreachBatch`` is at-least-once, so the load skips files its log already
  holds and finishes a run that logged but did not publish: a replayed epoch
  neither loses nor repeats a file.
* :func:`start_quarantine_load` holds each failing line back with its
  reasons (the epoch's quarantine partition is replaced on replay, so no row
  is written twice) and loads the remaining lines of each file.

There is no event-time state: batches carry no version, so a late file simply
applies when it lands, and the state is the stored tables plus the stream
checkpoint.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.functions.columns import bucket_index
from lodgewise.plans import loads
from lodgewise.sources import landed

LINES_DDL = "file_name string, landed_at timestamp, line_no int, line string"


def land_files(lines: DataFrame, landing: str) -> None:
    """Append landed lines to the landing folder, each file's lines together in one output file."""
    lines.repartition("file_name").sortWithinPartitions("file_name", "line_no").write.mode("append").parquet(landing)


def landing_waves(lines: DataFrame, waves: int) -> DataFrame:
    """Lines with ``wave`` (0..waves-1): files cut into arrival waves by landing time."""
    files = lines.groupBy("file_name").agg(F.min("landed_at").alias("_landed"))
    secs = files.select(F.unix_micros("_landed").cast("double").alias("_t"))
    cuts = sorted(set(secs.approxQuantile("_t", [i / waves for i in range(1, waves)], 0.0))) if waves > 1 else []
    at = F.unix_micros("_landed").cast("double")
    wave = bucket_index(at, cuts, strict=True)
    return lines.join(files.select("file_name", wave.alias("wave")), "file_name")


def _stream(spark: SparkSession, landing: str, csv_files: bool) -> DataFrame:
    """New landed lines: from Parquet line files, or from raw CSV files read whole as they land."""
    if csv_files:
        return landed.lines_of_files(spark.readStream.text(landing, wholetext=True))
    return spark.readStream.schema(LINES_DDL).parquet(landing)


def start_booking_load(spark: SparkSession, store: loads.BookingStore, landing: str, checkpoint: str,
                       lodgings: DataFrame, customers: DataFrame, csv_files: bool = False):
    """Process every file landed so far (trigger availableNow) and stop; returns the finished query.

    ``landing`` holds Parquet line files, or raw CSV files when ``csv_files``.
    """
    def load(batch: DataFrame, epoch_id: int) -> None:
        loads.ingest_files(store, batch, lodgings, customers)

    query = (_stream(spark, landing, csv_files).writeStream.foreachBatch(load)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def start_quarantine_load(spark: SparkSession, store: loads.BookingStore, landing: str, checkpoint: str,
                          lodgings: DataFrame, customers: DataFrame, csv_files: bool = False):
    """Quarantine failing lines and load the rest of each file, for every file landed so far."""
    from lodgewise.operators.changes import with_batch_order

    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]  # epochs of other streams have the same numbers

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        raw = landed.read_booking_lines(batch, keep=("line", "landed_at"))
        judged = landed.line_reasons(raw).persist()
        (judged.where(F.size("reasons") > 0)
         .select("file_name", "line_no", "line", "reasons", F.lit(f"{stream}-{epoch_id}").alias("epoch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(store.quarantine))
        good = landed.cast_booking_rows(judged.where(F.size("reasons") == 0), keep=("landed_at",))
        staged = with_batch_order(good.withColumnRenamed("file_name", "batch_id"), "landed_at")
        loads.load_batches(store, staged, lodgings, customers)
        judged.unpersist()
        batch.unpersist()

    query = (_stream(spark, landing, csv_files).writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


QUARANTINE_DDL = "file_name string, line_no int, line string, reasons array<string>, epoch string"


def read_quarantine(spark: SparkSession, store: loads.BookingStore) -> DataFrame:
    """The quarantined lines (empty if no line ever failed)."""
    if not loads.table_exists(spark, store.quarantine):
        return spark.createDataFrame([], QUARANTINE_DDL).drop("epoch")
    return spark.read.schema(QUARANTINE_DDL).parquet(store.quarantine).drop("epoch")
