"""The partner system's schema, converted to the canonical one on the way in.

The partner feed names stay dates ``check_in``/``check_out``, spells a
cancelled booking ``canceled`` and keeps one ``full_name`` and a
``nationality`` per guest.  Conversion renames and re-spells only; it never
fills defaults or splits names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewise.functions.columns import normalized_status


def normalize_partner_bookings(partner_bookings: DataFrame) -> DataFrame:
    """Partner bookings with canonical column names and status spelling, row for row."""
    return partner_bookings.select(
        "booking_id", "property_id", "customer_id", "booking_date",
        F.col("check_in").alias("check_in_date"), F.col("check_out").alias("check_out_date"),
        normalized_status().alias("status"), "revenue")


def normalize_partner_guests(partner_guests: DataFrame) -> DataFrame:
    """Partner guests with the canonical customer columns; columns it lacks are NULL."""
    missing = F.lit(None).cast("string")
    return partner_guests.select(
        "customer_id", "full_name",
        missing.alias("first_name"), missing.alias("last_name"), missing.alias("email"),
        missing.alias("phone"), F.col("nationality").alias("country"), missing.alias("loyalty_tier"))
