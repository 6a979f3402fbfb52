"""Calendar features of a date column, independent of the session's time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    dayofmonth,
    dayofyear,
    lit,
    month,
    trunc,
    weekofyear,
)

from demandloom.functions.numbers import flag

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SATURDAY = DAY_NAMES.index("Saturday")
WEEKDAY_FLAGS = tuple(f"is_{name.lower()}" for name in DAY_NAMES)
CALENDAR_PARTS = ("month_no", "day_of_year", "week_no", "week_num")
GRAINS = ("day", "week", "month")


def period_start(date_col: Column, grain: str) -> Column:
    """Truncate a date to the start of its day, week (Monday) or month."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    return date_col if grain == "day" else trunc(date_col, grain)


def month_start(date_col: Column) -> Column:
    """Return the first day of the month."""
    return period_start(date_col, "month")


def day_name(date_col: Column) -> Column:
    """Return the full English name of the weekday."""
    return lit(list(DAY_NAMES))[F.weekday(date_col)]


def week_of_month(date_col: Column) -> Column:
    """Return the week of the month (1 to 6). Weeks start on Monday, and week 1 contains the first of the month."""
    return ceil((F.weekday(month_start(date_col)) + dayofmonth(date_col)) / 7).cast(
        "int"
    )


def calendar_parts(date_col: Column) -> dict[str, Column]:
    """Return the month, day of year, ISO week and week of month, keyed by column name."""
    return dict(
        zip(
            CALENDAR_PARTS,
            (
                month(date_col),
                dayofyear(date_col),
                weekofyear(date_col),
                week_of_month(date_col),
            ),
        )
    )


def weekday_flags(date_col: Column) -> dict[str, Column]:
    """Return a weekend flag and the one-hot encoded weekday, with no category dropped."""
    weekday = F.weekday(date_col)
    one_hot = {name: flag(weekday == index) for index, name in enumerate(WEEKDAY_FLAGS)}
    return {"weekend_yn": flag(weekday >= SATURDAY), **one_hot}
