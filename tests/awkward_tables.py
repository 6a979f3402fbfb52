"""Small versions of all twelve input tables, covering the edge cases their data contracts allow.

All values are synthetic, including the malformed quantities and dates.
"""

import random
from datetime import date, timedelta
from pathlib import Path

from demandloom.sources import schemas
from tests.support import write_table

QUANTITIES = (
    "0",
    "-30",
    " 12 ",
    "+40",
    ".5",
    "7.",
    "2.5E2",
    "-3.9",
    "9999",
    "10000",
    "250000",
    "1e15",
    "1e400",
)
INVALID_QUANTITIES = (
    None,
    "",
    " ",
    "(100)",
    "1,000",
    "1d",
    "NaN",
    "inf",
    "１２０",
    "12\t",
    "5\n",
    ".",
    "--5",
)
INVALID_DATES = (
    None,
    "",
    "  ",
    "2014/2/30",
    "2016/5",
    "soon",
    "2016/5-3",
    "2011/12/31",
    "2017-01-01",
    "2016/11/3\n",
)
WAREHOUSES = ("WH-A",) * 6 + ("wh-a", "WH-A ", "Ｗ", "😀", "", None)
SERIES_CODES = (
    ("FC1", "BASIC"),
    ("FC2", "BASIC"),
    ("FC3", "NON_BASIC"),
    ("0", "0"),
    ("0", "BASIC"),
    (None, "BASIC"),
)
REGIONS = (
    ("R1", "FC1", "BASIC"),
    ("R2", "FC1", "BASIC"),
    ("R3", "FC3", "NON_BASIC"),
    ("CLOSED", "FC2", "BASIC"),
    ("NEW", "FC9", "BASIC"),
    ("RETIRED", None, "BASIC"),
)
HOLIDAY_NAMES = (
    "Bell Day",
    "Étoile",
    "lumenfest",
    "Thavra",
    "",
    None,
    "NoDelivery",
    "Shop_Lumenfest",
)
EVENT_NAMES = (
    "Shop_Flash",
    "Shop_Theme week",
    "Shop_Live",
    "Shop_ NoDelivery",
    "Shop_Coupon",
    "shop_flash",
)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write the tables to ``output_dir``. The rows are deterministic for a given seed."""
    rng = random.Random(seed)
    for table, rows in (
        *_generate_order_lines(rng),
        *_generate_store_tables(rng),
        *_generate_hourly_tables(rng),
        *_generate_calendar_tables(rng),
    ):
        rng.shuffle(rows)
        write_table(output_dir, table, rows)


def _or_null(
    rng: random.Random, value: object, null_probability: float = 0.08
) -> object:
    return None if rng.random() < null_probability else value


def _random_date(rng: random.Random, start_date: date, end_date: date) -> date:
    return start_date + timedelta(days=rng.randint(0, (end_date - start_date).days))


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 8)


def _generate_order_lines(rng: random.Random):
    def make_order_line(
        warehouse: str | None, start_date: date, end_date: date
    ) -> tuple:
        day = _random_date(rng, start_date, end_date)
        date_str = rng.choice((f"{day.year}/{day.month}/{day.day}", f" {day} "))
        quantity = (
            rng.choice(QUANTITIES + INVALID_QUANTITIES)
            if rng.random() < 0.3
            else str(rng.randint(1, 3000))
        )
        product = rng.choice(
            ("P1",) * 8 + (None, "", "p1", *(f"P{number}" for number in range(2, 15)))
        )
        category = rng.choice((None, "", *(f"C{number}" for number in range(12))))
        return (
            product,
            warehouse,
            category,
            rng.choice(INVALID_DATES) if rng.random() < 0.05 else date_str,
            quantity,
        )

    rows = [
        make_order_line(rng.choice(WAREHOUSES), date(2015, 12, 20), date(2016, 12, 31))
        for _ in range(2500)
    ]
    rows += [
        make_order_line("OPENS-LATE", date(2016, 12, 10), date(2016, 12, 31))
        for _ in range(30)
    ]
    rows += [
        make_order_line("CLOSES-EARLY", date(2012, 1, 1), date(2012, 1, 20))
        for _ in range(40)
    ]
    rows += [("P2", "STEADY", "C1", f"2016/11/{day}", "5") for day in range(1, 25)]
    yield schemas.DEMAND_LINES, _with_duplicates(rng, rows)


def _generate_store_tables(rng: random.Random):
    weeks = [date(2012, 10, 26) - timedelta(weeks=offset) for offset in range(40)]
    series = [(1, dept) for dept in range(1, 8)] + [
        (store, 1) for store in range(2, 14)
    ]
    sales = [
        (
            store,
            dept,
            week,
            rng.choice((None, -5.0, 0.0, *[rng.randint(1, 900_000) / 100] * 27)),
            week.day < 5,
        )
        for store, dept in series
        for week in weeks
        if rng.random() < 0.95
    ]
    # A store whose first complete rows fall in the holdout period, and a store with zero sales.
    sales += [(14, 1, week, 100.0 + week.day, week.day < 5) for week in weeks[:16]]
    sales += [(15, 1, week, 0.0, week.day < 5) for week in weeks]
    yield schemas.DEPT_SALES, sales

    def make_store_week(store: int, week: date) -> tuple:
        markdowns = (
            _or_null(rng, rng.randint(-500, 90_000) / 100, 0.5)
            for _ in schemas.MARKDOWNS
        )
        economic_indicators = (
            _or_null(rng, 100 + rng.random(), 0.03),
            rng.randint(30, 90) / 10,
        )
        is_holiday = (week.day < 5) != (rng.random() < 0.03)
        return (
            store,
            week,
            _or_null(rng, rng.uniform(-5, 90), 0.03),
            3.1,
            *markdowns,
            *economic_indicators,
            is_holiday,
        )

    store_weeks = [
        make_store_week(store, week) for store in range(1, 16) for week in weeks
    ]
    yield schemas.STORE_WEEKS, _with_duplicates(rng, store_weeks)
    stores = [
        (store, rng.choice("ABb"), rng.randint(1000, 9000))
        for store in (1, *range(5, 14), 15, 99)
    ]
    yield schemas.STORES, [*stores, (2, None, 500), (3, "A", None), (14, "Z", 700)]


def _generate_hourly_tables(rng: random.Random):
    # The dates exclude Mondays, have a multi-month gap, and extend past both ends of the date range.
    days = [
        date(2022, 9, 30) + timedelta(days=offset)
        for offset in (*range(4), *range(78, 123))
    ]
    days = [day for day in days if day.weekday() != 0]
    hours = (0, 1, 9, 13, 23)

    def make_order(day: date, hour: int, region: str | None) -> tuple:
        return (
            day,
            hour,
            region,
            _or_null(rng, rng.randint(-2, 40)),
            _or_null(rng, rng.randint(0, 9000) / 4),
        )

    regions = ("R1", "R1", "R1", "R2", "R3", "RETIRED", "r1", None)
    orders = [
        make_order(day, hour, region)
        for day in days
        for hour in hours
        for region in regions
        if rng.random() < 0.85
    ]
    orders += [make_order(day, 5, "CLOSED") for day in days[:8]] + [
        make_order(date(2023, 1, 28), 9, "NEW")
    ]
    yield schemas.HOURLY_ORDERS, _with_duplicates(rng, orders)
    yield schemas.REGION_MAP, list(REGIONS)

    def make_disruption() -> tuple:
        day, hour, _, *measures = make_order(
            rng.choice(days), rng.choice((*hours, 4)), None
        )
        region, center, dlvy_type = rng.choice(REGIONS + REGIONS[2:3])
        return (
            day,
            hour,
            _or_null(rng, region),
            _or_null(rng, center),
            dlvy_type,
            rng.choice((1, 1, 0, None)),
            *measures,
        )

    def make_campaign() -> tuple:
        counts = _or_null(rng, float(rng.randint(0, 900))), _or_null(
            rng, float(rng.randint(0, 99))
        )
        return (
            rng.choice(days),
            rng.choice((*hours, 4)),
            *rng.choice(SERIES_CODES),
            *counts,
        )

    yield schemas.DISRUPTIONS, _with_duplicates(
        rng, [make_disruption() for _ in range(200)]
    )
    yield schemas.PUSH_CAMPAIGNS, _with_duplicates(
        rng, [make_campaign() for _ in range(150)]
    )
    goals = [
        (day, *codes, rng.choice((None, 0.0, 150.0, 420.5, 600.0)))
        for day in days
        for codes in SERIES_CODES
    ]
    yield schemas.ORDER_GOALS, _with_duplicates(rng, goals)


def _generate_calendar_tables(rng: random.Random):
    start_date = date(2022, 12, 10)
    end_date = date(2023, 2, 5)

    def make_promotion() -> tuple:
        start = _random_date(rng, start_date, end_date)
        end = rng.choice(
            (date(2099, 12, 31), *[start + timedelta(days=rng.randint(-2, 9))] * 12)
        )
        promo_type = rng.choice(
            ("bundle", "coupon", "discount", "gift", "showcase", "Gift", "")
        )
        return tuple(
            _or_null(rng, value)
            for value in (
                rng.choice(("E1", "E1", "E2", "E3", "")),
                promo_type,
                start,
                end,
            )
        )

    def make_marketing_day() -> tuple:
        day = _random_date(rng, start_date, end_date)
        date_str = rng.choice(
            (f"{day}",) * 4
            + (f"{day} 09:30:00", f" {day}", f"{day}T00", "2022-11-31", "tbd", None)
        )
        event = rng.choice((None, "", " ", "live week", "LIVE", "pantry week"))
        return date_str, event, rng.choice((None, "", "storm: no parcel", "No Parcel"))

    yield schemas.PROMOTIONS, _with_duplicates(
        rng, [make_promotion() for _ in range(90)]
    )
    yield schemas.MARKETING_DAYS, [
        *(make_marketing_day() for _ in range(90)),
        ("2023-01-28", None, "no parcel"),
    ]
    holidays = [
        (
            _random_date(rng, start_date, end_date),
            rng.choice(HOLIDAY_NAMES + EVENT_NAMES),
        )
        for _ in range(60)
    ]
    holidays += [
        (date(2022, 9, 29), "Frostmoot"),
        (date(2022, 12, 24), "Lumenfest Eve"),
    ]
    holidays += [(date(2022, 12, 27), "Lumenfest"), (date(2023, 2, 9), "Thávra")]
    yield schemas.HOLIDAYS, _with_duplicates(rng, holidays)
