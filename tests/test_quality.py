"""Data-quality checks and partner normalisation against DuckDB SQL."""

import pytest
from pyspark.sql import functions as F

from lodgewise import jobs
from lodgewise.operators import quality
from oracle import compare

CHECKS = ["check_not_null", "check_unique_keys", "check_unique_emails", "check_booking_references",
          "check_allowed_values", "check_ranges", "check_stay_dates", "check_lengths",
          "validate_all_tables", "normalize_partner_bookings", "normalize_partner_guests",
          "validate_partner_feed"]


@pytest.mark.parametrize("name", CHECKS)
def test_check_matches_sql(spark, sf001, name):
    compare(getattr(jobs, name)(spark, sf001), sf001, name)


@pytest.mark.parametrize("name", CHECKS)
def test_check_matches_sql_on_odd_tables(spark, odd, name):
    compare(getattr(jobs, name)(spark, odd), odd, name)


def test_clean_rows_give_no_findings(spark):
    customers = spark.createDataFrame(
        [("C1", "Ana", "Lima", "ana@example.test", None, "PT", None, None)],
        "customer_id string, first_name string, last_name string, email string, phone string, "
        "country string, loyalty_tier string, created_at timestamp")
    lodgings = spark.createDataFrame(
        [("P1", "Sea View", "Porto", "hotel", 10, None, True, None)],
        "property_id string, property_name string, location string, property_type string, capacity int, "
        "star_rating decimal(2,1), is_active boolean, created_at timestamp")
    bookings = spark.sql(
        "SELECT 'B1' booking_id, 'P1' property_id, 'C1' customer_id, DATE'2024-01-01' booking_date, "
        "DATE'2024-02-01' check_in_date, DATE'2024-02-03' check_out_date, 'completed' status, "
        "CAST(10 AS DECIMAL(12,2)) revenue, CAST(NULL AS TIMESTAMP) created_at, CAST(NULL AS TIMESTAMP) updated_at")
    assert quality.validate_all_tables(customers, lodgings, bookings).count() == 0


def test_trailing_spaces_alone_do_not_break_a_length_limit(spark):
    bookings = spark.createDataFrame(
        [("B" * 20 + "   ",), (" " + "B" * 20,)], "booking_id string").select(
        "booking_id", *[F.lit(None).cast("string").alias(c) for c in ("property_id", "customer_id", "status")])
    found = quality.length_findings(bookings, quality.BOOKINGS).collect()
    assert [(r.column_name, r.length) for r in found] == [("booking_id", 21)]
