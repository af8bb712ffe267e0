"""Derived measures and KPIs as column expressions.

Rounding is Spark's ``round`` (half-up on the decimal value). Divisions use
``try_divide`` so a zero divisor yields NULL instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantledger.functions.cleaning import col

# Reading interval of the telemetry grid, in hours.
INTERVAL_HOURS = 3.0
# Annual contracted revenue assumes this load factor over 8760 hours.
CONTRACT_LOAD_FACTOR = 0.90
HOURS_PER_YEAR = 8760
DAYS_PER_YEAR = 365.25
DAYS_PER_MONTH = 30.44
OVERDUE_DAYS = 30
OPEN_END_DATE = "9999-12-31"


def interval_energy(mw: str | Column, hours: float = INTERVAL_HOURS) -> Column:
    """Energy of one interval in MWh, 4 dp."""
    return F.round(col(mw) * F.lit(hours), 4)


def availability_flag(status: str | Column) -> Column:
    """0 when the upper-cased status is exactly OFFLINE, else 1 (NULL gives 1)."""
    return F.when(F.upper(col(status)) == "OFFLINE", F.lit(0)).otherwise(F.lit(1))


def load_profile(load_factor: str | Column) -> Column:
    """PEAK at 90 or more, MID at 70 or more, BASE above 0, else OFFLINE."""
    lf = col(load_factor)
    return (
        F.when(lf >= 90, "PEAK").when(lf >= 70, "MID").when(lf > 0, "BASE").otherwise("OFFLINE")
    )


def year_month(c: str | Column) -> Column:
    """``yyyy-MM`` text of a date or timestamp."""
    return F.date_format(col(c), "yyyy-MM")


def critical_downtime_hours(severity: str | Column, minutes: str | Column) -> Column:
    """Minutes / 60 at 3 dp for CRITICAL alarms (NULL minutes stay NULL), else 0.0."""
    return (
        F.when(col(severity) == "CRITICAL", F.round(col(minutes) / F.lit(60.0), 3))
        .otherwise(F.lit(0.0))
    )


def contract_duration_years(start: str | Column, end: str | Column) -> Column:
    return F.round(F.datediff(col(end), col(start)) / F.lit(DAYS_PER_YEAR), 1)


def annual_contracted_revenue(mw: str | Column, tariff: str | Column) -> Column:
    return F.round(
        col(mw) * F.lit(HOURS_PER_YEAR) * F.lit(CONTRACT_LOAD_FACTOR) * col(tariff), 2
    )


def overdue_flag(status: str | Column, invoice_date: str | Column, as_of: str) -> Column:
    """Outstanding and more than 30 days old at ``as_of``; never NULL."""
    cond = (col(status) == "Outstanding") & (
        F.datediff(F.lit(as_of).cast("date"), col(invoice_date)) > OVERDUE_DAYS
    )
    return F.coalesce(cond, F.lit(False))


def ratio_pct(num: str | Column, den: str | Column, digits: int) -> Column:
    """``num / den * 100`` rounded; NULL when the divisor is 0 or NULL."""
    return F.round(F.try_divide(col(num), col(den)) * F.lit(100), digits)


def contract_status(is_current: str | Column, end: str | Column, as_of: str) -> Column:
    """Active when current; else Expired when it ended before ``as_of``; else Superseded."""
    return (
        F.when(col(is_current), F.lit("Active"))
        .when(col(end) < F.lit(as_of).cast("date"), F.lit("Expired"))
        .otherwise(F.lit("Superseded"))
    )


def months_remaining(is_current: str | Column, end: str | Column, as_of: str) -> Column:
    """Days to the end / 30.44 at 1 dp for current versions; can be negative."""
    return F.when(
        col(is_current),
        F.round(F.datediff(col(end), F.lit(as_of).cast("date")) / F.lit(DAYS_PER_MONTH), 1),
    )
