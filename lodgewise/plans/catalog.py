"""Declared tables and dashboard views in the session catalog.

``silver`` holds the stored tables with their declared schemas (required
flags, column defaults, a table description); ``gold`` holds the four
dashboard views.  Views store no rows, so a query after a load sees the
load.  Tables are external: dropping one drops its catalog entry only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.schemas import LOAD_TIME, STORED_TABLES, Table

SILVER = "silver"
GOLD = "gold"

# Column defaults are SQL expressions; the load time is the insert's current timestamp.
LOAD_TIME_SQL = "current_timestamp()"


def default_text(value: str | None) -> str | None:
    """The default as stated to users: the literal, or the SQL expression for the load time."""
    return LOAD_TIME_SQL if value == LOAD_TIME else value


def _default_sql(table: Table, column) -> str:
    if column.default is None:
        return ""
    if column.default == LOAD_TIME:
        return f" DEFAULT {LOAD_TIME_SQL}"
    if column.dtype == "string":
        return f" DEFAULT '{column.default}'"
    return f" DEFAULT {column.default}"


def table_ddl(table: Table) -> str:
    """Column list with NOT NULL for required columns and DEFAULT clauses."""
    return ", ".join(f"{c.name} {c.dtype.upper()}{' NOT NULL' if c.required else ''}{_default_sql(table, c)}"
                     for c in table.columns)


def ensure_databases(spark: SparkSession, root: str) -> None:
    for db in (SILVER, GOLD):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/{db}.db'")


def _drop_entry(spark: SparkSession, name: str) -> None:
    """Drop the catalog entry of a table or a view; stored rows stay."""
    if spark.catalog.tableExists(name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {name}")


def conform_table(spark: SparkSession, df: DataFrame, table: Table, location: str,
                  partition_by: str | None = None) -> str:
    """Store ``df`` as ``silver.<table>`` with the declared schema and description.

    Columns ``df`` has are cast to their declared types; columns it lacks get
    the table's column defaults (or NULL), never filling explicit NULLs.
    """
    name = f"{SILVER}.{table.name}"
    _drop_entry(spark, name)
    columns = table_ddl(table)
    partition = ""
    if partition_by:
        columns += f", {partition_by} STRING"
        partition = f" PARTITIONED BY ({partition_by})"
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{partition} "
              f"COMMENT '{table.description}' LOCATION '{location}'")
    present = [c for c in table.columns if c.name in df.columns]
    select = [F.col(c.name).cast(c.dtype).alias(c.name) for c in present]
    if partition_by:
        select.append(F.date_format("check_in_date", "yyyy-MM").alias(partition_by))
    view = f"_conform_{table.name}"
    rows = df.select(*select)
    if partition_by:
        # by range, so that a partition gets few files and a large one is still spread over tasks
        rows = rows.repartitionByRange(partition_by, table.key)
    rows.createOrReplaceTempView(view)
    names = ", ".join([c.name for c in present] + ([partition_by] if partition_by else []))
    spark.sql(f"INSERT OVERWRITE TABLE {name} ({names}) SELECT {names} FROM {view}")
    spark.catalog.dropTempView(view)
    return name


def declared_columns(spark: SparkSession) -> DataFrame:
    """One row per declared column of the stored tables, in declared order, from the catalog."""
    rows = []
    for table in STORED_TABLES:
        stored = {f.name: f.dataType.simpleString() for f in spark.table(f"{SILVER}.{table.name}").schema}
        for c in table.columns:
            rows.append((table.name, c.name, stored[c.name], c.required, default_text(c.default)))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, required boolean, default_value string")


def conform_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Store customers, lodgings and bookings with their declared schemas; list the declared columns."""
    ensure_databases(spark, root)
    for table in STORED_TABLES:
        partition = "check_in_month" if table.name == "bookings" else None
        conform_table(spark, tables[table.name], table, f"{root}/{table.name}", partition)
    return declared_columns(spark)


# The four dashboard views, in Spark SQL over the stored tables named in braces.  Means are decimal quotients rounded once; the
# cancellation percentage is computed in integers.  A spend's rank is 1 plus the customers with a
# larger spend: those in higher bands (a window over the list of bands) plus those above it in its
# own band (a window per band), so no window holds every customer.  A band is the spend's integer
# part with all but its three leading digits zeroed (exact integer division by a power of ten);
# bands keep the order of spends, and there are at most 900 per digit count and sign, however
# many customers there are.
GOLD_VIEWS = {
    "vw_property_revenue_report": (
        "What each property has earned from finished stays, with its rating and season",
        """
        SELECT p.property_id, p.property_name, p.location, p.property_type, p.star_rating,
               b.completed_bookings, b.total_revenue,
               CAST(round(try_divide(b.total_revenue, CAST(b.revenues AS DECIMAL(20,0))), 2) AS DECIMAL(38,2))
                   AS avg_revenue_per_booking,
               CAST(round(try_divide(CAST(b.nights AS DECIMAL(20,0)), CAST(b.completed_bookings AS DECIMAL(20,0))), 1)
                   AS DECIMAL(38,1)) AS avg_stay_nights,
               b.first_completed_stay, b.last_completed_stay
        FROM {lodgings} p
        JOIN (SELECT property_id, count(*) AS completed_bookings,
                     CAST(sum(revenue) AS DECIMAL(22,2)) AS total_revenue, count(revenue) AS revenues,
                     sum(datediff(check_out_date, check_in_date)) AS nights,
                     min(check_in_date) AS first_completed_stay, max(check_in_date) AS last_completed_stay
              FROM {bookings} WHERE status = 'completed' GROUP BY property_id) b
          ON b.property_id = p.property_id
        ORDER BY total_revenue DESC NULLS FIRST, property_id
        """),
    "vw_executive_summary": (
        "How many bookings stand in each state, what they earned or will earn, and how many fell through",
        """
        SELECT total_bookings, completed_bookings, cancelled_bookings, confirmed_bookings,
               realised_revenue, pipeline_revenue,
               CASE WHEN total_bookings > 0 THEN CAST(CAST(
                   (cancelled_bookings * 20000 + total_bookings) div (2 * total_bookings) AS DECIMAL(20,0)) / 100
                   AS DECIMAL(38,2)) END AS cancellation_rate_pct
        FROM (SELECT count(*) AS total_bookings,
                     count_if(status = 'completed') AS completed_bookings,
                     count_if(status = 'cancelled') AS cancelled_bookings,
                     count_if(status = 'confirmed') AS confirmed_bookings,
                     CAST(coalesce(sum(CASE WHEN status = 'completed' THEN revenue END), 0) AS DECIMAL(22,2))
                         AS realised_revenue,
                     CAST(coalesce(sum(CASE WHEN status = 'confirmed' THEN revenue END), 0) AS DECIMAL(22,2))
                         AS pipeline_revenue
              FROM {bookings})
        """),
    "vw_monthly_revenue": (
        "Completed bookings and revenue per check-in month",
        """
        SELECT date_format(check_in_date, 'yyyy-MM') AS month, count(*) AS completed_bookings,
               CAST(sum(revenue) AS DECIMAL(22,2)) AS total_revenue,
               CAST(round(try_divide(sum(revenue), CAST(count(revenue) AS DECIMAL(20,0))), 2) AS DECIMAL(38,2))
                   AS avg_booking_value
        FROM {bookings} WHERE status = 'completed'
        GROUP BY date_format(check_in_date, 'yyyy-MM')
        ORDER BY month
        """),
    "vw_top_customers": (
        "Guests in order of what they spent on finished stays",
        """
        WITH g AS (
            SELECT customer_id, concat(first_name, ' ', last_name) AS customer_name, loyalty_tier, country,
                   sum(stays) AS completed_stays, CAST(sum(spend) AS DECIMAL(22,2)) AS lifetime_spend
            FROM (SELECT customer_id, count(*) AS stays, sum(revenue) AS spend
                  FROM {bookings} WHERE status = 'completed' GROUP BY customer_id)
            JOIN {customers} USING (customer_id)
            GROUP BY customer_id, first_name, last_name, loyalty_tier, country),
        d AS (SELECT lifetime_spend, count(*) AS n, floor(lifetime_spend) AS u FROM g GROUP BY lifetime_spend),
        p AS (SELECT *, CAST(concat('1', repeat('0', greatest(length(CAST(abs(u) AS STRING)) - 3, 0)))
                             AS DECIMAL(38,0)) AS w
              FROM d),
        s AS (SELECT lifetime_spend, n,
                     CASE WHEN u < 0 THEN -1 ELSE 1 END * CAST(abs(u) div w AS DECIMAL(3,0)) * w AS band
              FROM p),
        t AS (SELECT band, sum(n) AS n FROM s GROUP BY band),
        o AS (SELECT band, coalesce(sum(n) OVER (ORDER BY band DESC NULLS FIRST
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ahead
              FROM t),
        r AS (SELECT s.lifetime_spend,
                     1 + o.ahead + coalesce(sum(s.n) OVER (PARTITION BY s.band ORDER BY s.lifetime_spend DESC NULLS FIRST
                                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                         AS spend_rank
              FROM s JOIN o ON s.band <=> o.band)
        SELECT g.customer_id, g.customer_name, g.loyalty_tier, g.country, g.completed_stays, g.lifetime_spend,
               CAST(r.spend_rank AS BIGINT) AS spend_rank
        FROM g JOIN r ON g.lifetime_spend <=> r.lifetime_spend
        """),
}


def gold_report(view: str, **tables: DataFrame) -> DataFrame:
    """The rows that a dashboard view would show over the given tables."""
    return next(iter(tables.values())).sparkSession.sql(GOLD_VIEWS[view][1], **tables)


def publish_view(spark: SparkSession, view: str) -> DataFrame:
    """Create or replace one view in ``gold`` over the tables of ``silver``, and return it."""
    description, sql = GOLD_VIEWS[view]
    sql = sql.format(**{table.name: f"{SILVER}.{table.name}" for table in STORED_TABLES})
    spark.sql(f"CREATE OR REPLACE VIEW {GOLD}.{view} COMMENT '{description}' AS {sql}")
    return spark.table(f"{GOLD}.{view}")


def register_files(spark: SparkSession, root: str, paths: dict[str, str]) -> None:
    """Name stored Parquet tables in ``silver``; no rows are copied, and each read sees the files as they are."""
    ensure_databases(spark, root)
    for table, path in paths.items():
        _drop_entry(spark, f"{SILVER}.{table}")
        spark.sql(f"CREATE VIEW {SILVER}.{table} AS SELECT * FROM parquet.`{path}`")


def register_silver(spark: SparkSession, root: str, bookings_path: str, lodgings: DataFrame,
                    customers: DataFrame) -> None:
    """silver.bookings over the stored (month-partitioned) fact table; the dimensions stored beside it."""
    # a view lists the files whenever it is read, so it shows every load without a refresh
    register_files(spark, root, {"bookings": bookings_path})
    for name, df in (("lodgings", lodgings), ("customers", customers)):
        _drop_entry(spark, f"{SILVER}.{name}")
        df.write.mode("overwrite").option("path", f"{root}/{name}").saveAsTable(f"{SILVER}.{name}")


def publish_gold_views(spark: SparkSession) -> DataFrame:
    """Create or replace the four views in ``gold``; one row per view with the rows it returns now."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {GOLD}")
    counts = [(view, publish_view(spark, view).count()) for view in GOLD_VIEWS]
    return spark.createDataFrame(counts, "view_name string, row_count bigint")
