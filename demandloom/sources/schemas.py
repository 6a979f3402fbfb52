"""Explicit schemas for the input tables. Nothing is inferred, so planning a job reads no data."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """The schema and CSV layout of an input table.

    Attributes:
        name: The file or directory name, without ``.parquet`` or ``.csv``.
        columns: Mapping from column name to Spark SQL type.
        by_position: Map CSV fields to columns by position, ignoring the header.
        header_aliases: Mapping from alternative lowercase CSV headers to column names.
        other_names: Alternative file names for the table.
    """

    name: str
    columns: Mapping[str, str]
    by_position: bool = False
    header_aliases: Mapping[str, str] = field(default_factory=dict)
    other_names: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


MARKDOWNS = ("markdown1", "markdown2", "markdown3", "markdown4", "markdown5")
STORE_CONDITIONS = ("temperature", "fuel_price", *MARKDOWNS, "cpi", "unemployment")

DEMAND_LINES = TableSpec(
    "demand_lines",
    dict.fromkeys(
        ("prd_code", "warehouse", "category", "order_date", "order_qty"), "string"
    ),
    by_position=True,
)

DEPT_SALES = TableSpec(
    "dept_sales",
    {
        "store": "bigint",
        "dept": "bigint",
        "week_date": "date",
        "weekly_sales": "double",
        "isholiday": "boolean",
    },
    header_aliases={"date": "week_date"},
    other_names=("train",),
)
STORE_WEEKS = TableSpec(
    "store_weeks",
    {
        "store": "bigint",
        "week_date": "date",
        **dict.fromkeys(STORE_CONDITIONS, "double"),
        "isholiday": "boolean",
    },
    header_aliases={"date": "week_date"},
    other_names=("features",),
)
STORES = TableSpec(
    "stores",
    {"store": "bigint", "store_type": "string", "store_size": "int"},
    header_aliases={"type": "store_type", "size": "store_size"},
)

HOURLY_ORDERS = TableSpec(
    "hourly_orders",
    {
        "biz_ymd": "date",
        "biz_hour": "int",
        "region_group_code": "string",
        "ord_cnt": "bigint",
        "ord_sales": "double",
    },
)
REGION_MAP = TableSpec(
    "region_map",
    {"region_group_code": "string", "center_code": "string", "dlvy_type": "string"},
)
DISRUPTIONS = TableSpec(
    "disruptions",
    {
        "biz_ymd": "date",
        "biz_hour": "int",
        "region_group_code": "string",
        "center_code": "string",
        "delivery_type": "string",
        "is_continuity": "int",
        "ord_cnt": "bigint",
        "ord_sales": "double",
    },
)
PUSH_CAMPAIGNS = TableSpec(
    "push_campaigns",
    {
        "biz_ymd": "date",
        "biz_hour": "int",
        "center_code": "string",
        "dlvy_type": "string",
        "push_cnt": "double",
        "pure_hit_cnt": "double",
    },
)
ORDER_GOALS = TableSpec(
    "order_goals",
    {
        "biz_ymd": "date",
        "center_cd": "string",
        "dlvy_type": "string",
        "ar_cnt": "double",
    },
)
PROMOTIONS = TableSpec(
    "promotions",
    {
        "event_code": "string",
        "promo_type": "string",
        "period_from": "date",
        "period_to": "date",
    },
)
HOLIDAYS = TableSpec("holidays", {"ymd": "date", "holiday": "string"})
MARKETING_DAYS = TableSpec(
    "marketing_days",
    {"ymd": "string", "marketing_event": "string", "dlvy_stop": "string"},
)
