"""DuckDB SQL for the control totals of the four source tables."""

from demandloom.sources.schemas import (
    DEMAND_LINES,
    DEPT_SALES,
    STORE_WEEKS,
    STORES,
    TableSpec,
)

_ORDER_DATE = """CASE WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2}')
    THEN try_strptime(trim(order_date, ' '), ['%Y/%m/%d', '%Y-%m-%d'])::DATE END"""


def _control_totals_sql(table: TableSpec, date_expr: str) -> str:
    def sum_columns(template: str, *dtypes: str) -> str:
        column_names = (
            name
            for name, dtype in table.columns.items()
            if dtype in dtypes or not dtypes
        )
        return f"sum({' + '.join(['0', *(f'coalesce({template.format(name)}, 0)' for name in column_names)])})"

    return f"""
SELECT '{table.name}' AS table_name,
    if(year(day) >= 1, printf('%04d-%02d', year(day), month(day)), 'undated') AS month_key,
    count(*) AS row_cnt,
    {sum_columns("({} IS NULL)::INT")}::BIGINT AS null_cnt,
    {sum_columns("length({})", "string")}::BIGINT AS char_cnt,
    {sum_columns("abs({})", "double")}::DOUBLE AS number_total
FROM (SELECT *, {date_expr} AS day FROM {table.name})
GROUP BY month_key
"""


_TABLE_DATE_EXPRS = (
    (DEMAND_LINES, _ORDER_DATE),
    (DEPT_SALES, "week_date"),
    (STORE_WEEKS, "week_date"),
    (STORES, "NULL::DATE"),
)

CONTROL_TOTALS = " UNION ALL ".join(
    _control_totals_sql(table, date_expr) for table, date_expr in _TABLE_DATE_EXPRS
)
