"""Declared constraints enforced as distributed checks.

Parquet tables accept NOT NULL, PRIMARY KEY and CHECK declarations without
enforcing them, so each rule is a job that lists the rows breaking it.
Row rules (not null, allowed values, ranges, stay dates, lengths) are one
projection per table with no shuffle; uniqueness is a partial aggregate; a
reference check is an anti-join (broadcast when the parent is small by
statistics, otherwise a skew-split sort-merge join).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewise.functions.columns import bad_stay, nights, trimmed_length
from lodgewise.schemas import BOOKINGS, CUSTOMERS, LODGINGS, RANGES, Table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _explode_findings(df: DataFrame, table: Table, findings: list[tuple[Column, Column]],
                      value_name: str, value_type: str) -> DataFrame:
    """One output row per (row, finding) whose condition holds: finding = (condition, struct value)."""
    items = [F.when(cond, value) for cond, value in findings]
    arr = F.array_compact(F.array(*items)) if items else F.array()
    return (df.select(F.col(table.key).alias("record_key"), F.explode(arr).alias("_f"))
            .select(F.lit(table.name).alias("table_name"), "record_key",
                    F.col("_f.column_name").alias("column_name"),
                    F.col("_f.value").cast(value_type).alias(value_name)))


def not_null_findings(df: DataFrame, table: Table) -> DataFrame:
    """table_name, record_key, column_name for each NULL in a required column."""
    return (df.select(F.col(table.key).alias("record_key"),
                      F.explode(F.array_compact(F.array(*[
                          F.when(F.col(c).isNull(), F.lit(c)) for c in table.required]))).alias("column_name"))
            .select(F.lit(table.name).alias("table_name"), "record_key", "column_name"))


def check_not_null(customers: DataFrame, lodgings: DataFrame, bookings: DataFrame) -> DataFrame:
    return _union([not_null_findings(customers, CUSTOMERS), not_null_findings(lodgings, LODGINGS),
                   not_null_findings(bookings, BOOKINGS)])


def unique_findings(df: DataFrame, table: Table, column: str | None = None) -> DataFrame:
    """table_name, column_name, record_key, occurrences for each non-NULL value held by 2+ rows.

    Keys compress well, so partitions merged by their size on disk would put
    very many values into one task's memory; a stated number keeps them apart.
    """
    c = column or table.key
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.where(F.col(c).isNotNull()).select(c).repartition(tasks, c).groupBy(c).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table.name).alias("table_name"), F.lit(c).alias("column_name"),
                    F.col(c).alias("record_key"), "occurrences"))


def check_unique_keys(customers: DataFrame, lodgings: DataFrame, bookings: DataFrame) -> DataFrame:
    return _union([unique_findings(customers, CUSTOMERS), unique_findings(lodgings, LODGINGS),
                   unique_findings(bookings, BOOKINGS)])


def check_unique_emails(customers: DataFrame) -> DataFrame:
    """email, occurrences, customer_ids (sorted, repeats kept) for each email on 2+ rows.

    Emails are counted first with a partial aggregate; only the repeated ones
    are joined back to gather their customer ids.
    """
    repeated = (customers.where(F.col("email").isNotNull()).groupBy("email")
                .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))
    ids = (customers.join(repeated.select("email"), "email", "left_semi")
           .groupBy("email").agg(F.sort_array(F.collect_list("customer_id")).alias("customer_ids")))
    return repeated.join(ids, "email").select("email", "occurrences", "customer_ids")


def reference_findings(child: DataFrame, child_key: str, column: str, parent: DataFrame,
                       parent_key: str) -> DataFrame:
    """child_key, column_name, missing_value for non-NULL references matching no parent key.

    The parent keys are hashed and the references streamed past them, so a task
    never holds all references to one very common key, as sorting them would.
    """
    parents = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull()).distinct().hint("shuffle_hash")
    return (child.where(F.col(column).isNotNull()).join(parents, column, "left_anti")
            .select(F.col(child_key).alias(child_key), F.lit(column).alias("column_name"),
                    F.col(column).alias("missing_value")))


def check_booking_references(bookings: DataFrame, lodgings: DataFrame, customers: DataFrame) -> DataFrame:
    return _union([reference_findings(bookings, "booking_id", "property_id", lodgings, "property_id"),
                   reference_findings(bookings, "booking_id", "customer_id", customers, "customer_id")])


def allowed_findings(df: DataFrame, table: Table) -> DataFrame:
    """table_name, record_key, column_name, bad_value for values outside the allowed list (NULL passes)."""
    findings = [(F.coalesce(~F.col(c).isin(*values), F.lit(False)),
                 F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
                for c, values in table.allowed.items()]
    return _explode_findings(df, table, findings, "bad_value", "string")


def check_allowed_values(customers: DataFrame, lodgings: DataFrame, bookings: DataFrame) -> DataFrame:
    return _union([allowed_findings(customers, CUSTOMERS), allowed_findings(lodgings, LODGINGS),
                   allowed_findings(bookings, BOOKINGS)])


def _outside(c: str, bounds: tuple) -> Column:
    lo, lo_incl, hi, hi_incl = bounds
    conds = []
    if lo is not None:
        conds.append(F.col(c) < lo if lo_incl else F.col(c) <= lo)
    if hi is not None:
        conds.append(F.col(c) > hi if hi_incl else F.col(c) >= hi)
    return F.coalesce(reduce(lambda a, b: a | b, conds), F.lit(False))


def range_findings(df: DataFrame, table: Table) -> DataFrame:
    """table_name, record_key, column_name, bad_value (text at the declared scale) for out-of-range values."""
    findings = [(_outside(c, bounds),
                 F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
                for (t, c), bounds in RANGES.items() if t == table.name]
    return _explode_findings(df, table, findings, "bad_value", "string")


def check_ranges(lodgings: DataFrame, bookings: DataFrame) -> DataFrame:
    return _union([range_findings(lodgings, LODGINGS), range_findings(bookings, BOOKINGS)])


def check_stay_dates(bookings: DataFrame) -> DataFrame:
    """booking_id, check_in_date, check_out_date, nights where check-out is not after check-in."""
    return (bookings.where(F.col("check_out_date") <= F.col("check_in_date"))
            .select("booking_id", "check_in_date", "check_out_date", nights().alias("nights")))


def length_findings(df: DataFrame, table: Table) -> DataFrame:
    """table_name, record_key, column_name, length for text over its limit (trailing spaces aside)."""
    findings = [(F.coalesce(trimmed_length(c) > n, F.lit(False)),
                 F.struct(F.lit(c).alias("column_name"), trimmed_length(c).alias("value")))
                for c, n in table.lengths.items()]
    return _explode_findings(df, table, findings, "length", "int")


def check_lengths(customers: DataFrame, lodgings: DataFrame, bookings: DataFrame) -> DataFrame:
    return _union([length_findings(customers, CUSTOMERS), length_findings(lodgings, LODGINGS),
                   length_findings(bookings, BOOKINGS)])


def row_findings(df: DataFrame, table: Table) -> DataFrame:
    """record_key, rule, column_name for every rule that a row breaks on its own, from one pass over the table."""
    faults = ([(F.col(c).isNull(), "not_null", c) for c in table.required]
              + [(~F.col(c).isin(*values), "allowed", c) for c, values in table.allowed.items()]
              + [(_outside(c, bounds), "range", c) for (t, c), bounds in RANGES.items() if t == table.name]
              + [(trimmed_length(c) > n, "length", c) for c, n in table.lengths.items()])
    if table is BOOKINGS:
        faults.append((bad_stay(), "stay_dates", "check_out_date"))
    found = F.array_compact(F.array(*[F.when(broken, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name")))
                                      for broken, rule, c in faults]))
    return df.select(F.col(table.key).alias("record_key"), F.explode(found).alias("f")).select("record_key", "f.*")


def _repeated(df: DataFrame, table: Table, column: str | None = None) -> DataFrame:
    return unique_findings(df, table, column).select("record_key", F.lit("unique").alias("rule"), "column_name")


def _unknown(bookings: DataFrame, lodgings: DataFrame, customers: DataFrame) -> DataFrame:
    return check_booking_references(bookings, lodgings, customers).select(
        F.col("booking_id").alias("record_key"), F.lit("reference").alias("rule"), "column_name")


def validate_all_tables(customers: DataFrame, lodgings: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every finding of every declared rule as table_name, record_key, rule, column_name."""
    tables = [(CUSTOMERS, customers, _repeated(customers, CUSTOMERS, "email")), (LODGINGS, lodgings, None),
              (BOOKINGS, bookings, _unknown(bookings, lodgings, customers))]
    return _union([found.select(F.lit(table.name).alias("table_name"), "record_key", "rule", "column_name")
                   for table, df, more in tables for found in (row_findings(df, table), _repeated(df, table), more) if found is not None])


def validate_partner_feed(normalized: DataFrame, lodgings: DataFrame, guests: DataFrame) -> DataFrame:
    """Findings over normalised partner bookings, held to the rules of bookings, as booking_id, rule, column_name."""
    return _union([row_findings(normalized, BOOKINGS), _repeated(normalized, BOOKINGS), _unknown(normalized, lodgings, guests)]
                  ).withColumnRenamed("record_key", "booking_id")
