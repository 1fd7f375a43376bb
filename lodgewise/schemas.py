"""Declared tables: columns, Spark types, required flags, defaults and rules.

These specs drive conforming tables before they are stored and every
data-quality check, so a rule is declared once and enforced everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Allowed values of the three enumerated columns.
LOYALTY_TIERS = ("none", "bronze", "silver", "gold", "platinum")
PROPERTY_TYPES = ("hotel", "b&b", "vacation_rental", "hostel", "resort")
BOOKING_STATUSES = ("confirmed", "cancelled", "completed")

# The status spelling used by the partner system for a cancelled booking.
PARTNER_CANCELLED = "canceled"

LOAD_TIME = "load time"


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str
    required: bool = False
    default: str | None = None
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    name: str
    key: str
    columns: tuple[Column, ...]
    description: str
    allowed: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def lengths(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length}

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.dtype}" for c in self.columns)


CUSTOMERS = Table(
    name="customers",
    key="customer_id",
    description="People who book stays, with contact details and loyalty tier",
    columns=(
        Column("customer_id", "string", True, None, 20),
        Column("first_name", "string", True, None, 100),
        Column("last_name", "string", True, None, 100),
        Column("email", "string", True, None, 200),
        Column("phone", "string", False, None, 30),
        Column("country", "string", False, None, 60),
        Column("loyalty_tier", "string", False, "none", 20),
        Column("created_at", "timestamp", False, LOAD_TIME),
    ),
    allowed={"loyalty_tier": LOYALTY_TIERS},
)

LODGINGS = Table(
    name="lodgings",
    key="property_id",
    description="Places to stay, with what they offer and how many guests they take",
    columns=(
        Column("property_id", "string", True, None, 20),
        Column("property_name", "string", True, None, 200),
        Column("location", "string", True, None, 200),
        Column("property_type", "string", True, None, 30),
        Column("capacity", "int", True),
        Column("star_rating", "decimal(2,1)"),
        Column("is_active", "boolean", False, "true"),
        Column("created_at", "timestamp", False, LOAD_TIME),
    ),
    allowed={"property_type": PROPERTY_TYPES},
)

BOOKINGS = Table(
    name="bookings",
    key="booking_id",
    description="Stays that guests reserved, with dates, state and price",
    columns=(
        Column("booking_id", "string", True, None, 20),
        Column("property_id", "string", True, None, 20),
        Column("customer_id", "string", True, None, 20),
        Column("booking_date", "date", True),
        Column("check_in_date", "date", True),
        Column("check_out_date", "date", True),
        Column("status", "string", True, None, 20),
        Column("revenue", "decimal(12,2)", True, "0"),
        Column("created_at", "timestamp", False, LOAD_TIME),
        Column("updated_at", "timestamp", False, LOAD_TIME),
    ),
    allowed={"status": BOOKING_STATUSES},
)

STORED_TABLES = (CUSTOMERS, LODGINGS, BOOKINGS)

# The eight business columns of a booking, as staged by a change batch.
BATCH_COLUMNS = BOOKINGS.column_names[:8]
BATCH_DDL = ", ".join(f"{c.name} {c.dtype}" for c in BOOKINGS.columns[:8])

# Staged text columns with a 20-character limit: the three ids and status.
KEY_LIMIT = 20
LIMITED_BATCH_COLUMNS = ("booking_id", "property_id", "customer_id", "status")

AUDIT_DDL = BATCH_DDL + ", loaded_at timestamp, batch_id string"

# Column ranges: (lower, lower inclusive, upper, upper inclusive); None means open.
RANGES = {
    ("lodgings", "capacity"): (0, False, None, False),
    ("lodgings", "star_rating"): (1, True, 5, True),
    ("bookings", "revenue"): (0, True, None, False),
}
