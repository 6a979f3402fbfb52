"""Aggregate regional orders into the hourly panel: one row per day, hour and series, with three forecast targets."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    weekday,
    when,
)

from demandloom.functions.dates import SATURDAY
from demandloom.functions.numbers import sum_or_zero, truncate
from demandloom.functions.text import series_key
from demandloom.operators.cleaning import drop_incomplete
from demandloom.operators.joins import join_lookup
from demandloom.operators.panels import (
    allocate_unassigned,
    extend_panel,
    impute_by_quantile,
    sum_by_key,
    spread_forward,
    add_matching_measures,
)
from demandloom.plans.hourly.config import (
    DAY,
    DEFAULTS,
    HOUR,
    KEY,
    MEASURES,
    REGION,
    SERIES,
    HourlyConfig,
)
from demandloom.plans.hourly.inputs import HourlyInputs
from demandloom.runtime import materialize, repartition_for_compute
from demandloom.sources.tables import Source


def intraday_window() -> WindowSpec:
    """Return a window partitioned by series and day, ordered by hour."""
    return Window.partitionBy(SERIES, DAY).orderBy(HOUR)


def with_series_key(df: DataFrame) -> DataFrame:
    """Add the series key, such as ``FC1_BASIC``. The key is null if the centre or delivery type is missing."""
    return df.withColumn(SERIES, series_key("center_code", "dlvy_type"))


def map_to_series(
    orders_df: DataFrame, regions_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join batch or streaming rows to their series key by region. Unknown and retired regions have no match."""
    lookup_df = with_series_key(regions_df.filter(isnotnull("center_code"))).select(
        REGION, SERIES
    )
    return join_lookup(orders_df, lookup_df, REGION, how)


def impute_disrupted_orders(inputs: HourlyInputs) -> DataFrame:
    """Return regional orders with disrupted own-fleet hours imputed by quantile and Saturday parcel counts zeroed."""
    config = inputs.config
    site = inputs.config.site
    join_keys = [DAY, HOUR, REGION]
    disrupted_df = (
        inputs.extract("disruptions")
        .filter(col("is_continuity") == 1)
        .select(*join_keys)
        .distinct()
    )
    orders_df = join_lookup(inputs.extract("orders"), inputs.regions, REGION)
    orders_df = orders_df.join(
        disrupted_df.withColumn("disrupted", lit(True)), join_keys, "left"
    )
    is_parcel_saturday = (col("dlvy_type") == site.parcel_type) & (
        weekday(DAY) == SATURDAY
    )
    flagged_df = orders_df.fillna(0, list(MEASURES)).select(
        *join_keys,
        weekday(DAY).alias("weekday"),
        when(is_parcel_saturday, 0).otherwise(col("ord_cnt")).alias("ord_cnt"),
        "ord_sales",
        (col("dlvy_type").eqNullSafe(site.fleet_type) & isnotnull("disrupted")).alias(
            "repaired"
        ),
    )
    group_keys = [REGION, "weekday", HOUR]
    history_filter = (
        col(DAY) < config.first_forecast_day if config.repair_from_past else None
    )
    imputed_df = impute_by_quantile(
        flagged_df,
        "repaired",
        group_keys,
        MEASURES,
        config.repair_quantile,
        history_filter,
    )
    return imputed_df.select(
        *join_keys, *(truncate(col(name)).alias(name) for name in MEASURES), "repaired"
    )


def compute_series_totals(inputs: HourlyInputs) -> DataFrame:
    """Sum orders and sales per day, hour and series. High-volume hubs are pre-aggregated before the shuffle."""
    orders_df = inputs.extract("orders")
    if inputs.config.repair_disruptions:
        orders_df = impute_disrupted_orders(inputs).withColumn(
            "ord_sales", col("ord_sales").cast("double")
        )
    return sum_by_key(map_to_series(orders_df, inputs.regions), KEY, MEASURES)


def _load_carryover(inputs: HourlyInputs) -> DataFrame:
    return with_series_key(inputs.extract("carryover")).withColumn(HOUR, lit(0))


def build_series_panel(inputs: HourlyInputs) -> DataFrame:
    """Return :func:`compute_series_totals` with each day's parcel carry-over added to hour 0."""
    return add_matching_measures(
        compute_series_totals(inputs), _load_carryover(inputs), KEY, MEASURES
    )


def compute_campaign_uplift(inputs: HourlyInputs) -> DataFrame:
    """Sum campaign-attributed orders per day, hour and series, allocating unassigned orders by configured share."""
    site = inputs.config.site
    campaigns_df = with_series_key(
        drop_incomplete(
            inputs.extract("uplift"), ["center_code", "dlvy_type", "pure_hit_cnt"]
        )
    )
    is_unassigned = (col("center_code") == site.unassigned_code) & (
        col("dlvy_type") == site.unassigned_code
    )
    allocated_df = allocate_unassigned(
        campaigns_df, is_unassigned, SERIES, "pure_hit_cnt", site.uplift_shares
    )
    return sum_by_key(allocated_df, KEY, ["pure_hit_cnt"])


def build_campaign_free_panel(inputs: HourlyInputs) -> DataFrame:
    """Extend :func:`build_series_panel` with campaign uplift spread over the rest of its day, and orders net of it."""
    uplift_df = compute_campaign_uplift(inputs).withColumnRenamed(
        "pure_hit_cnt", "uplift_cnt"
    )
    joined_df = repartition_for_compute(
        build_series_panel(inputs).join(uplift_df, list(KEY), "left"), [SERIES]
    )
    panel_df = spread_forward(joined_df, "uplift_cnt", intraday_window())
    return panel_df.withColumn(
        "ord_cnt_purehit", truncate(col("ord_cnt") - col("uplift_cnt"))
    )


def add_run_day_rows(panel_df: DataFrame, inputs: HourlyInputs) -> DataFrame:
    """Add missing run-day rows so that every series, including closed ones, covers each distinct hour in the panel.

    The aggregated panel is materialized first, so collecting its hours or weekdays does not rescan the raw orders.
    """
    materialized_df = materialize(panel_df)
    hours = materialized_df.agg(collect_set(HOUR)).scalar()
    return extend_panel(
        repartition_for_compute(materialized_df, [SERIES]),
        [SERIES],
        DAY,
        HOUR,
        inputs.config.run_day,
        hours,
    )


def build_future_panel(inputs: HourlyInputs) -> DataFrame:
    """Build the panel of all three targets, including the run day's unobserved hours."""
    return add_run_day_rows(
        build_campaign_free_panel(inputs).drop("uplift_cnt"), inputs
    )


def hourly_disruption_repair(
    spark: SparkSession, source: Source, config: HourlyConfig = DEFAULTS
) -> DataFrame:
    """Impute disrupted hours in regional orders with a quantile (default 0.9) per region, weekday and hour."""
    return impute_disrupted_orders(HourlyInputs(spark, source, config))


def hourly_series_panel(
    spark: SparkSession, source: Source, config: HourlyConfig = DEFAULTS
) -> DataFrame:
    """Return hourly orders and sales per centre and delivery type, including parcel carry-over."""
    return build_series_panel(HourlyInputs(spark, source, config))


def campaign_uplift_allocation(
    spark: SparkSession, source: Source, config: HourlyConfig = DEFAULTS
) -> DataFrame:
    """Return campaign orders per series and hour, with unassigned orders allocated across the hubs."""
    return compute_campaign_uplift(HourlyInputs(spark, source, config))


def hourly_campaign_free_orders(
    spark: SparkSession, source: Source, config: HourlyConfig = DEFAULTS
) -> DataFrame:
    """Return hourly orders net of push campaign uplift."""
    return build_campaign_free_panel(HourlyInputs(spark, source, config))


def hourly_future_panel(
    spark: SparkSession, source: Source, config: HourlyConfig = DEFAULTS
) -> DataFrame:
    """Return the hourly panel extended with the run day's remaining hours to forecast."""
    return build_future_panel(HourlyInputs(spark, source, config))


def hourly_rollup_audit(
    spark: SparkSession, source: Source, config: HourlyConfig = DEFAULTS
) -> DataFrame:
    """Reconcile daily raw orders with the panel, reporting unmapped orders dropped and carry-over added or lost.

    Repeats the panel's transformations in a single scan, keeping rows from unmapped regions under a null series key.
    """
    inputs = HourlyInputs(spark, source, config)
    carryover_df = _load_carryover(inputs)
    orders_df = map_to_series(
        inputs.extract("orders"), inputs.regions, "left"
    ).withColumn("raw_rows", lit(1))
    totals_df = sum_by_key(orders_df, KEY, ["raw_rows", "ord_cnt"]).withColumn(
        "raw_cnt", col("ord_cnt")
    )
    is_unmapped = isnull(SERIES)
    daily = add_matching_measures(totals_df, carryover_df, KEY, ["ord_cnt"]).groupBy(
        DAY
    )
    daily = daily.agg(
        sum_or_zero("raw_rows").alias("raw_rows"),
        sum_or_zero("raw_cnt").alias("raw_cnt"),
        sum_or_zero(when(is_unmapped, col("raw_rows"))).alias("dropped_rows"),
        sum_or_zero(when(is_unmapped, col("raw_cnt"))).alias("dropped_cnt"),
        sum_or_zero(col("ord_cnt") - col("raw_cnt")).alias("carry_added"),
        sum_or_zero(when(~is_unmapped, col("ord_cnt"))).alias("panel_cnt"),
    )
    daily_carryover_df = carryover_df.groupBy(DAY).agg(
        sum_or_zero("ord_cnt").alias("deferred")
    )
    carry_lost = coalesce("deferred", lit(0)) - col("carry_added")
    audit_df = daily.join(daily_carryover_df, DAY, "left")
    return audit_df.select(
        *daily.drop("panel_cnt").columns, carry_lost.alias("carry_lost"), "panel_cnt"
    )
