"""SQL fragments shared by the DuckDB reference queries.

Each ``duckdb_sql`` module implements its package's queries in plain, unoptimized SQL with the default
settings, over views named after the input tables. The tests compare the Spark results against them.
"""

from collections.abc import Iterable

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def expand_template(template: str, values: Iterable[object]) -> str:
    """Substitute each value for ``#`` in the template and join the results with commas."""
    return ", ".join(template.replace("#", str(value)) for value in values)


def calendar_parts(date_col: str) -> str:
    """Return SQL for the month, day of year, ISO week and week of month."""
    return f"""month({date_col})::INT AS month_no, dayofyear({date_col})::INT AS day_of_year, week({date_col})::INT AS week_no,
        (date_diff('day', date_trunc('week', date_trunc('month', {date_col})), {date_col}) // 7 + 1)::INT AS week_num"""


def weekday_flags(date_col: str) -> str:
    """Return SQL that one-hot encodes the weekday."""
    return expand_template(f"(lower(dayname({date_col})) = '#')::INT AS is_#", WEEKDAYS)


def ewma(list_col: str, span: object) -> str:
    """Return SQL for the exponentially weighted moving average of a list of doubles. A null list yields null."""
    return f"list_reduce({list_col}, lambda level, value: (1 - 2 / ({span} + 1)) * level + 2 / ({span} + 1) * value)"


def quartiles(column: str) -> str:
    """Return SQL for exact, linearly interpolated quartiles."""
    return expand_template(f"quantile_cont({column}::DOUBLE, # / 4) AS q#", (1, 2, 3))


def r_squared(actual_col: str) -> str:
    """Return SQL for R squared, using the residuals in the ``gap`` column."""
    return f"if(min({actual_col}) < max({actual_col}), 1 - sum(gap::DOUBLE * gap) / (count(*) * var_pop({actual_col})), NULL)"
