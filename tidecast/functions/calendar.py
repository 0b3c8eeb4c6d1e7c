"""Calendar parts, retail events and day distances as native column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days of the month on which wages are paid (the payday flag).
PAYDAYS = (1, 5, 15, 25)
# Targets for the distance to the next payday; 31 acts as an end-of-month stop
# even though it is not flagged as a payday.
PAYDAY_STOPS = (1, 5, 15, 25, 31)
# The Christmas run-up: December, days 20 to 25 inclusive.
CHRISTMAS_MONTH, CHRISTMAS_FIRST_DAY, CHRISTMAS_LAST_DAY = 12, 20, 25
# Month length assumed by the double-day distance (not calendar-true).
DOUBLE_DAY_MONTH_LENGTH = 31


def _flag(cond: Column) -> Column:
    return cond.cast("int")


def calendar_columns(date: Column) -> dict[str, Column]:
    """The nine calendar columns.

    ``day_of_week`` counts Monday as 0; ``week_of_year`` is the ISO week while
    ``year`` stays the calendar year (2023-01-01 is week 52 of year 2023).
    """
    dow = F.weekday(date)
    return {
        "day_of_week": dow,
        "day_of_month": F.dayofmonth(date),
        "month": F.month(date),
        "quarter": F.quarter(date),
        "year": F.year(date),
        "week_of_year": F.weekofyear(date),
        "is_weekend": _flag(dow >= 5),
        "is_month_start": _flag(F.dayofmonth(date) == 1),
        "is_month_end": _flag(date == F.last_day(date)),
    }


def event_columns(date: Column, paydays=PAYDAYS) -> dict[str, Column]:
    """Payday, double-day (day equals month number) and Christmas run-up flags."""
    day, month = F.dayofmonth(date), F.month(date)
    return {
        "is_payday": _flag(day.isin(*paydays)),
        "is_double_day": _flag(day == month),
        "is_christmas": _flag(
            (month == CHRISTMAS_MONTH) & day.between(CHRISTMAS_FIRST_DAY, CHRISTMAS_LAST_DAY)
        ),
    }


def days_to_next_stop(day: Column, stops=PAYDAY_STOPS) -> Column:
    """Smallest ``stop - day`` that is not negative, as a CASE chain over sorted stops.

    It does not roll into the next month: with the default stops day 31 gives 0
    and 28 February gives 3.  Days past the last stop give NULL.
    """
    ordered = sorted(stops)
    chain = F.when(day <= ordered[0], ordered[0] - day)
    return reduce(lambda acc, p: acc.when(day <= p, p - day), ordered[1:], chain).cast("int")


def days_to_double_day(date: Column, month_length: int = DOUBLE_DAY_MONTH_LENGTH) -> Column:
    """``month - day`` when the day has not passed the month number, else
    ``month_length - day + month`` (December rolls on to a 'month 13')."""
    day, month = F.dayofmonth(date), F.month(date)
    return F.when(day <= month, month - day).otherwise(month_length - day + month).cast("int")


def proximity_columns(date: Column) -> dict[str, Column]:
    return {
        "days_to_payday": days_to_next_stop(F.dayofmonth(date)),
        "days_to_double_day": days_to_double_day(date),
    }
