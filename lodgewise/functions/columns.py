"""Column expressions shared by reports, checks and loads.

All arithmetic stays in exact decimals: means are ``sum / count`` rounded once
(half away from zero), never ``avg`` (which rounds to 6 places first).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgewise.schemas import BOOKING_STATUSES, KEY_LIMIT, PARTNER_CANCELLED


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(total: str | Column, count: str | Column, scale: int) -> Column:
    """``round(total / count, scale)`` in decimals; NULL when count is 0 or total NULL."""
    quotient = F.try_divide(col(total), col(count).cast("decimal(20,0)"))
    return F.round(quotient, scale).cast(f"decimal(38,{scale})")


def exact_mean_of_int(total: str | Column, count: str | Column, scale: int) -> Column:
    """Mean of an integer sum, kept exact by turning the sum into a decimal first."""
    return exact_mean(col(total).cast("decimal(20,0)"), count, scale)


def percent(part: str | Column, whole: str | Column, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded half up to ``scale`` places; NULL when whole is 0.

    Computed in integers, ``(2 * part * 100 * 10^scale + whole) div (2 * whole)``,
    so no intermediate rounding can move a value across a half.
    """
    factor = 100 * 10 ** scale
    p = col(part).cast("long")
    w = col(whole).cast("long")
    num = p * (2 * factor) + w
    den = w * 2
    # num - (num mod den) is a multiple of den, so this decimal quotient is an exact integer
    units = F.when(w > 0, (num - F.pmod(num, den)).cast("decimal(38,0)") / den.cast("decimal(38,0)"))
    return (units / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")


def nights(check_in: str | Column = "check_in_date", check_out: str | Column = "check_out_date") -> Column:
    """Days from check-in to check-out (zero or negative for a bad range)."""
    return F.datediff(col(check_out), col(check_in))


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one space, last name; NULL if either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def month_text(d: str | Column) -> Column:
    """The calendar month of a date as ``yyyy-MM`` text."""
    return F.date_format(col(d), "yyyy-MM")


def is_status(c: str | Column, value: str) -> Column:
    """Exact comparison with one status word; NULL compares as false."""
    return F.coalesce(col(c) == F.lit(value), F.lit(False))


def differs_from(old: str | Column, new: str | Column) -> Column:
    """Whether both values are there and differ."""
    return F.coalesce(col(old) != col(new), F.lit(False))


def count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def sum_where(cond: Column, value: str | Column) -> Column:
    return F.sum(F.when(cond, col(value)))


def trimmed_length(c: str | Column) -> Column:
    """Length in code points after removing trailing spaces only."""
    return F.length(F.rtrim(col(c)))


def too_long(c: str | Column, limit: int = KEY_LIMIT) -> Column:
    return F.coalesce(trimmed_length(c) > limit, F.lit(False))


def bad_status(c: str | Column = "status") -> Column:
    """A non-NULL status outside the allowed list (NULL passes)."""
    return F.coalesce(~col(c).isin(*BOOKING_STATUSES), F.lit(False))


def negative(c: str | Column = "revenue") -> Column:
    return F.coalesce(col(c) < 0, F.lit(False))


def bad_stay(check_in: str | Column = "check_in_date", check_out: str | Column = "check_out_date") -> Column:
    """Check-out on or before check-in; NULL dates pass."""
    return F.coalesce(col(check_out) <= col(check_in), F.lit(False))


def normalized_status(c: str | Column = "status") -> Column:
    """The partner spelling ``canceled`` (exactly) becomes ``cancelled``; all else is kept."""
    return F.when(col(c) == F.lit(PARTNER_CANCELLED), F.lit("cancelled")).otherwise(col(c))


def reasons(*flags: tuple[Column, str]) -> Column:
    """Sorted, distinct array of the labels whose condition holds."""
    items = [F.when(cond, F.lit(label)) for cond, label in flags]
    if not items:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*items))))


def bucket_index(value: Column, cuts: list[float], strict: bool = False) -> Column:
    """How many cut points lie at or below ``value`` (below it when ``strict``): 0..len(cuts).

    A monotone bucket number for range splits.  Every few cuts one is compared
    first, then those that follow it, so thousands of cuts cost little per row.
    A missing value is in the first bucket.
    """
    ordered = sorted(cuts)
    if not ordered:
        return F.lit(0)

    def passed(some: Column) -> Column:
        return F.size(F.filter(some, lambda cut: cut < value if strict else cut <= value))

    step = math.isqrt(len(ordered)) + 1
    before = F.greatest(passed(F.array(*map(F.lit, ordered[::step]))) - 1, F.lit(0)) * step
    return before + passed(F.slice(F.array(*map(F.lit, ordered)), before + 1, F.lit(step)))
