"""Calendar expressions derived from `step`, the 1-based hour in which a payment occurred."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_format,
    floor,
    lit,
    pmod,
    trunc,
)

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

# Calendar date of step 1.
FIRST_DATE = date(2019, 1, 1)


def sim_day(step: Column) -> Column:
    return floor((step - 1) / HOURS_PER_DAY) + 1


def sim_week(step: Column) -> Column:
    return floor((step - 1) / HOURS_PER_WEEK) + 1


def hour_of_day(step: Column) -> Column:
    return pmod(step - 1, lit(HOURS_PER_DAY)).cast("int")


def calendar_columns(step: Column) -> dict[str, Column]:
    """Derive the time dimension attributes from `step`, avoiding a fact-to-dimension join."""
    return {
        "sim_day": sim_day(step),
        "sim_week": sim_week(step),
        "hour_of_day": hour_of_day(step),
    }


def step_date(step: Column, anchor: date = FIRST_DATE) -> Column:
    """Convert an hourly step to a calendar date."""
    return date_add(lit(anchor), (sim_day(step) - 1).cast("int"))


def step_month(step: Column, anchor: date = FIRST_DATE, unit: str = "month") -> Column:
    """Return the first day of a step's month.

    One month of payments is too short to compare with monthly series, so the macro analyses
    treat each step as a month. Pass `unit="hour"` to treat each step as an hour.
    """
    if unit == "month":
        return add_months(lit(anchor.replace(day=1)), (step - 1).cast("int"))
    if unit == "hour":
        return trunc(step_date(step, anchor), "month")
    raise ValueError(f"a step is a 'month' or an 'hour', not {unit!r}")


def year_month(date_col: Column) -> Column:
    return date_format(date_col, "yyyy-MM")
