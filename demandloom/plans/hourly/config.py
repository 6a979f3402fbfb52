"""Configuration and column names for the hourly job."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from demandloom.kernels.boosting import BoostingSettings

DAY = "biz_ymd"
HOUR = "biz_hour"
SERIES = "center_dlvy"
REGION = "region_group_code"
KEY = (DAY, HOUR, SERIES)
MEASURES = ("ord_cnt", "ord_sales")
# Maps each target column to its prediction column.
TARGETS = {
    "ord_cnt": "pred_cnt",
    "ord_sales": "pred_sales",
    "ord_cnt_purehit": "pred_cnt_purehit",
}


@dataclass(frozen=True)
class Site:
    """Business-specific codes and keywords. Keywords match as exact, case-sensitive substrings.

    Attributes:
        fleet_type: Delivery type code for own-fleet delivery.
        parcel_type: Delivery type code for parcel delivery.
        unassigned_code: Placeholder for both centre and delivery type in campaigns not assigned to a series.
        uplift_shares: Share of unassigned campaign orders allocated to each series.
        closing_series: The series that takes no orders on days without parcel delivery.
        company_marker: Keyword that distinguishes company events from public holidays in the calendar.
        major_holidays: Keywords for holidays that affect demand for weeks.
        days_before_holiday: Length in days of the window before a major holiday.
        days_after_holiday: Length in days of the window after a major holiday.
        company_events: Company event keywords, keyed by flag column.
        parcel_stop: Keyword that marks a day without parcel delivery in the marketing sheet.
        marketing_events: Marketing event keywords, keyed by flag column.
        promotion_types: Promotion types to pivot into columns.
    """

    fleet_type: str = "BASIC"
    parcel_type: str = "NON_BASIC"
    unassigned_code: str = "0"
    uplift_shares: Mapping[str, float] = field(
        default_factory=lambda: {"FC1_BASIC": 0.5, "FC2_BASIC": 0.5}
    )
    closing_series: str = "FC3_NON_BASIC"
    company_marker: str = "Shop_"
    major_holidays: tuple[str, ...] = ("Lumenfest", "Frostmoot", "Thávra")
    days_before_holiday: int = 14
    days_after_holiday: int = 7
    company_events: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "flash_sale_yn": ("Shop_Flash",),
            "themed_week_yn": ("Shop_Theme", "Shop_Live"),
            "dlvy_stop_yn": ("NoDelivery",),
            "coupon_yn": ("Shop_Coupon",),
        }
    )
    parcel_stop: str = "no parcel"
    marketing_events: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {"ar_live_yn": ("live",), "ar_week_yn": ("week",)}
    )
    promotion_types: tuple[str, ...] = (
        "bundle",
        "coupon",
        "discount",
        "gift",
        "showcase",
    )


@dataclass(frozen=True)
class HourlyConfig:
    """Configuration for a single run of the hourly job.

    Attributes:
        start: Start date of the historical data.
        run_at: Date and hour of the run. The date is the day to forecast.
        lookback_days: Number of days before the run day to forecast again.
        repair_disruptions: Impute disrupted hours before the roll-up. Off by default because it tends to overcorrect.
        repair_quantile: Quantile used to impute a disrupted hour, computed per region, weekday and hour.
        repair_from_past: Compute those quantiles only from days before the first forecast day, to prevent
            forecast-period orders from leaking into the training data.
        lag_days: Maximum lookback in days for same-hour lags, rolling means and smoothing spans.
        change_days: Number of day-over-day changes between those lags to use as features, limited by the lag range.
        push_days: Maximum lookback in days for same-hour lags of push message counts.
        cumulative_push_lags: Also include lags of day-to-date push message counts as features.
        site: Business-specific codes and keywords.
        boosting: Hyperparameters for the per-series models.
    """

    start: date = date(2022, 10, 1)
    run_at: datetime = datetime(2023, 1, 28, 14)
    lookback_days: int = 0
    repair_disruptions: bool = False
    repair_quantile: float = 0.9
    repair_from_past: bool = False
    lag_days: int = 29
    change_days: int = 16
    push_days: int = 14
    cumulative_push_lags: bool = False
    site: Site = field(default_factory=Site)
    boosting: BoostingSettings = BoostingSettings()

    @property
    def run_day(self) -> date:
        """The run date, which is also the last date to read and forecast."""
        return self.run_at.date()

    @property
    def first_forecast_day(self) -> date:
        """The start date of the forecast period."""
        return self.run_day - timedelta(days=self.lookback_days)


DEFAULTS = HourlyConfig()
