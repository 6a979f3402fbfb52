"""DuckDB SQL equivalents of the hourly queries."""

from demandloom.plans.duckdb_parts import (
    WEEKDAYS,
    calendar_parts,
    expand_template,
    r_squared,
    ewma,
    weekday_flags,
)

_KEY = "biz_ymd, biz_hour, center_dlvy"
_START = "DATE '2022-10-01'"
_RUN_DAY = "DATE '2023-01-28'"
_IN_RANGE = f"biz_ymd BETWEEN {_START} AND {_RUN_DAY}"
_CARRYOVER_FILTER = (
    f"delivery_type = 'NON_BASIC' AND biz_ymd > {_START} AND biz_ymd <= {_RUN_DAY}"
)
_WINDOWS = """WINDOW lane AS (PARTITION BY center_dlvy, biz_hour ORDER BY biz_ymd),
    today AS (PARTITION BY center_dlvy, biz_ymd ORDER BY biz_hour)"""
_LAGS = range(1, 30)
_STEPS = range(1, 17)
_SHARES = (1, 2, 3, 5, 7, 10, 11, 14, 21)
_PUSHES = range(1, 15)
_PROMOTION_TYPES = ("bundle", "coupon", "discount", "gift", "showcase")

_MARKETING_SHEET = """
SELECT try_strptime(ymd, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])::DATE AS biz_ymd, marketing_event, dlvy_stop
FROM marketing_days
WHERE regexp_full_match(ymd, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
"""

SOURCE_EXTRACT = " UNION ALL ".join(
    f"""SELECT '{name}' AS source_name, count(*) AS row_cnt, min({date_col}) AS first_date, max({date_col}) AS last_date
    FROM {table} WHERE {condition}"""
    for name, table, date_col, condition in (
        ("orders", "hourly_orders", "biz_ymd", _IN_RANGE),
        ("disruptions", "disruptions", "biz_ymd", _IN_RANGE),
        ("goals", "order_goals", "biz_ymd", _IN_RANGE),
        ("pushes", "push_campaigns", "biz_ymd", _IN_RANGE),
        ("carryover", "disruptions", "biz_ymd", _CARRYOVER_FILTER),
        ("uplift", "push_campaigns", "biz_ymd", f"biz_ymd >= {_START}"),
        ("holidays", "holidays", "ymd", f"ymd >= {_START}"),
        ("promotions", "promotions", "period_to", f"period_to >= {_START}"),
        ("marketing", f"({_MARKETING_SHEET})", "biz_ymd", f"biz_ymd >= {_START}"),
    )
)

DISRUPTION_REPAIR = f"""
WITH flagged AS (
    SELECT biz_ymd, biz_hour, region_group_code,
        CASE WHEN dlvy_type = 'NON_BASIC' AND isodow(biz_ymd) = 6 THEN 0 ELSE coalesce(ord_cnt, 0) END AS given_cnt,
        coalesce(ord_sales, 0) AS given_sales,
        coalesce(dlvy_type = 'BASIC', false) AND EXISTS (
            SELECT 1 FROM disruptions d
            WHERE d.biz_ymd = o.biz_ymd AND d.biz_hour = o.biz_hour AND d.region_group_code = o.region_group_code
                AND d.is_continuity = 1
        ) AS repaired
    FROM hourly_orders o LEFT JOIN region_map USING (region_group_code)
    WHERE {_IN_RANGE}
), typical AS (
    SELECT *, {expand_template("round(quantile_cont(given_#::DOUBLE, 0.9) OVER peers, 4) AS typical_#", ("cnt", "sales"))}
    FROM flagged WINDOW peers AS (PARTITION BY region_group_code, isodow(biz_ymd), biz_hour)
)
SELECT biz_ymd, biz_hour, region_group_code,
    {expand_template("trunc(if(repaired, typical_#, given_#))::BIGINT AS ord_#", ("cnt", "sales"))}, repaired
FROM typical
"""

_TOTALS = f"""
SELECT biz_ymd, biz_hour, center_code || '_' || dlvy_type AS center_dlvy,
    sum(coalesce(ord_cnt, 0)) AS own_cnt, sum(coalesce(ord_sales, 0)) AS own_sales
FROM hourly_orders JOIN region_map USING (region_group_code)
WHERE center_code IS NOT NULL AND {_IN_RANGE}
GROUP BY ALL
"""

_CARRYOVER = f"""
SELECT biz_ymd, 0 AS biz_hour, center_code || '_NON_BASIC' AS center_dlvy,
    sum(ord_cnt) AS carry_cnt, sum(ord_sales) AS carry_sales
FROM disruptions WHERE {_CARRYOVER_FILTER}
GROUP BY biz_ymd, center_code
"""

SERIES_PANEL = f"""
SELECT {_KEY}, (own_cnt + coalesce(carry_cnt, 0))::BIGINT AS ord_cnt, own_sales + coalesce(carry_sales, 0) AS ord_sales
FROM ({_TOTALS}) LEFT JOIN ({_CARRYOVER}) USING ({_KEY})
"""

ROLLUP_AUDIT = f"""
WITH raw AS (
    SELECT biz_ymd, count(*) AS raw_rows, coalesce(sum(ord_cnt), 0)::BIGINT AS raw_cnt,
        count(*) FILTER (center_code IS NULL) AS dropped_rows,
        coalesce(sum(ord_cnt) FILTER (center_code IS NULL), 0)::BIGINT AS dropped_cnt
    FROM hourly_orders LEFT JOIN region_map USING (region_group_code) WHERE {_IN_RANGE} GROUP BY ALL
), carried AS (
    SELECT biz_ymd, sum(carry_cnt) FILTER (own_cnt IS NOT NULL) AS added,
        sum(carry_cnt) FILTER (own_cnt IS NULL) AS lost
    FROM ({_CARRYOVER}) LEFT JOIN ({_TOTALS}) USING ({_KEY}) GROUP BY ALL
), kept AS (SELECT biz_ymd, sum(ord_cnt) AS orders FROM ({SERIES_PANEL}) GROUP BY ALL)
SELECT raw.*, coalesce(added, 0)::BIGINT AS carry_added, coalesce(lost, 0)::BIGINT AS carry_lost,
    coalesce(orders, 0)::BIGINT AS panel_cnt
FROM raw LEFT JOIN carried USING (biz_ymd) LEFT JOIN kept USING (biz_ymd)
"""

UPLIFT_ALLOCATION = f"""
WITH campaigns AS (
    SELECT biz_ymd, biz_hour, center_code || '_' || dlvy_type AS center_dlvy, pure_hit_cnt FROM push_campaigns
    WHERE biz_ymd >= {_START} AND pure_hit_cnt IS NOT NULL
)
SELECT {_KEY}, sum(pure_hit_cnt) AS pure_hit_cnt
FROM (
    SELECT * FROM campaigns WHERE center_dlvy <> '0_0'
    UNION ALL
    SELECT biz_ymd, biz_hour, unnest(['FC1_BASIC', 'FC2_BASIC']), pure_hit_cnt / 2
    FROM campaigns WHERE center_dlvy = '0_0'
)
GROUP BY ALL
"""

CAMPAIGN_FREE_ORDERS = f"""
WITH filled AS (
    SELECT *, last_value(pure_hit_cnt IGNORE NULLS) OVER today AS latest
    FROM ({SERIES_PANEL}) LEFT JOIN ({UPLIFT_ALLOCATION}) USING ({_KEY}) {_WINDOWS}
), shared AS (
    SELECT {_KEY}, ord_cnt, ord_sales,
        coalesce(latest / count(latest) OVER (PARTITION BY biz_ymd, center_dlvy), 0) AS uplift_cnt
    FROM filled
)
SELECT *, trunc(ord_cnt - uplift_cnt)::BIGINT AS ord_cnt_purehit FROM shared
"""

FUTURE_PANEL = f"""
WITH observed AS ({CAMPAIGN_FREE_ORDERS}), run_day AS (
    SELECT {_RUN_DAY} AS biz_ymd, unnest((SELECT list(DISTINCT biz_hour) FROM observed)) AS biz_hour, center_dlvy
    FROM (SELECT DISTINCT center_dlvy FROM observed)
)
SELECT {_KEY}, ord_cnt, ord_sales, ord_cnt_purehit, ord_cnt IS NULL AS is_added
FROM observed FULL JOIN run_day USING ({_KEY})
"""

CALENDAR_FEATURES = f"""
SELECT {_KEY}, {calendar_parts("biz_ymd")}, (isodow(biz_ymd) > 5)::INT AS weekend_yn,
    (dense_rank() OVER (ORDER BY dayname(biz_ymd)) - 1)::INT AS weekday_code, {weekday_flags("biz_ymd")}
FROM ({FUTURE_PANEL})
"""

HOLIDAY_FLAGS = f"""
WITH named AS (
    SELECT ymd AS biz_ymd, string_agg(holiday, '&' ORDER BY holiday) AS holiday_names,
        bool_or(regexp_matches(holiday, 'Lumenfest|Frostmoot|Thávra')) AS is_major
    FROM holidays WHERE ymd >= {_START} AND NOT contains(holiday, 'Shop_') GROUP BY ALL
), majors AS (SELECT biz_ymd AS major_day FROM named WHERE is_major)
SELECT {_KEY}, holiday_names,
    (is_major IS TRUE)::INT AS traditional_holiday_yn, (is_major IS FALSE)::INT AS public_holiday_yn,
    (is_major IS NOT TRUE AND EXISTS (FROM majors WHERE major_day - biz_ymd BETWEEN 1 AND 14))::INT AS before_holiday,
    (is_major IS NOT TRUE AND EXISTS (FROM majors WHERE biz_ymd - major_day BETWEEN 1 AND 7))::INT AS after_holiday
FROM ({FUTURE_PANEL}) LEFT JOIN named USING (biz_ymd)
"""

COMPANY_EVENT_FLAGS = f"""
SELECT {_KEY},
    max((contains(holiday, 'Shop_Flash') IS TRUE)::INT) AS flash_sale_yn,
    max((regexp_matches(holiday, 'Shop_Theme|Shop_Live') IS TRUE)::INT) AS themed_week_yn,
    max((contains(holiday, 'NoDelivery') IS TRUE)::INT) AS dlvy_stop_yn,
    max((contains(holiday, 'Shop_Coupon') IS TRUE)::INT) AS coupon_yn
FROM ({FUTURE_PANEL}) LEFT JOIN (FROM holidays WHERE contains(holiday, 'Shop_')) ON ymd = biz_ymd
GROUP BY ALL
"""

MARKETING_FLAGS = f"""
WITH days AS (
    SELECT biz_ymd,
        max((contains(dlvy_stop, 'no parcel') IS TRUE)::INT) AS dlvy_stop,
        {expand_template("max((contains(marketing_event, '#') IS TRUE)::INT) AS ar_#_yn", ("live", "week"))},
        max((length(marketing_event) > 0 IS TRUE)::INT) AS ar_mkt_yn
    FROM ({_MARKETING_SHEET}) GROUP BY ALL
)
SELECT {_KEY}, dlvy_stop, ar_live_yn, ar_week_yn, ar_mkt_yn FROM ({FUTURE_PANEL}) LEFT JOIN days USING (biz_ymd)
"""

PROMOTION_COUNTS = f"""
WITH panel AS ({FUTURE_PANEL}), days AS (
    SELECT biz_ymd, {expand_template("count(DISTINCT event_code) FILTER (promo_type = '#') AS promo_#", _PROMOTION_TYPES)}
    FROM (SELECT DISTINCT biz_ymd FROM panel) JOIN promotions ON biz_ymd BETWEEN period_from AND period_to
    WHERE event_code IS NOT NULL AND promo_type IS NOT NULL GROUP BY ALL
)
SELECT {_KEY}, {expand_template("promo_#", _PROMOTION_TYPES)} FROM panel LEFT JOIN days USING (biz_ymd)
"""

GOAL_FEATURES = f"""
WITH goals AS (
    SELECT biz_ymd, center_cd || '_' || dlvy_type AS center_dlvy, sum(ar_cnt) AS ar_cnt FROM order_goals GROUP BY ALL
), ratios AS (
    SELECT {_KEY}, ar_cnt, ord_cnt / nullif(ar_cnt, 0) AS ord_ratio_ar
    FROM ({FUTURE_PANEL}) LEFT JOIN goals USING (biz_ymd, center_dlvy)
), lagged AS (
    SELECT *, {expand_template("lag(ord_ratio_ar, 7 * #) OVER lane AS ord_ratio_ar_w#", (1, 2, 3))} FROM ratios {_WINDOWS}
)
SELECT *, list_avg([ord_ratio_ar_w1, ord_ratio_ar_w2]) AS ord_ratio_ar_w2_mean,
    list_avg([ord_ratio_ar_w1, ord_ratio_ar_w2, ord_ratio_ar_w3]) AS ord_ratio_ar_w3_mean,
    {expand_template("ord_ratio_ar_w#_mean * ar_cnt AS ord_pred_cnt_ar_w#", (2, 3))}
FROM lagged
"""

LAG_FEATURES = f"""
WITH summed AS (
    SELECT *, if(ord_cnt IS NULL, NULL, sum(ord_cnt) OVER today)::BIGINT AS ord_cnt_cum FROM ({FUTURE_PANEL}) {_WINDOWS}
)
SELECT {_KEY}, ord_cnt_cum,
    [{expand_template("lag(ord_cnt, #) OVER lane", _LAGS)}] AS ord_cnt_d,
    [{expand_template("lag(ord_cnt_cum, #) OVER lane", _LAGS)}] AS ord_cnt_cum_d,
    [{expand_template("avg(ord_cnt) OVER (lane ROWS BETWEEN # PRECEDING AND 1 PRECEDING)", _LAGS)}] AS ord_cnt_roll_d
FROM summed {_WINDOWS}
"""

SMOOTHING_FEATURES = f"""
SELECT {_KEY}, {expand_template(ewma("past", "#") + " AS ord_cnt_ewm_d#", _LAGS)}
FROM (
    SELECT *, list(ord_cnt::DOUBLE) OVER (lane ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS past
    FROM ({FUTURE_PANEL}) {_WINDOWS}
)
"""


def _change_rate_columns(measure: str) -> str:
    lag = f"{measure}_d"
    return f"""{expand_template(f"({lag}[#] - {lag}[# + 1]) / nullif({lag}[# + 1], 0) AS {measure}_change_d#", _STEPS)},
        ({lag}[2] - {lag}[7]) / nullif({lag}[7], 0) AS {measure}_change_w1,
        ({lag}[7] - {lag}[14]) / nullif({lag}[14], 0) AS {measure}_change_w2,
        ({lag}[14] - {lag}[21]) / nullif({lag}[21], 0) AS {measure}_change_w3"""


CHANGE_FEATURES = f"SELECT {_KEY}, {_change_rate_columns('ord_cnt')}, {_change_rate_columns('ord_cnt_cum')} FROM ({LAG_FEATURES})"

SHARE_FEATURES = f"""
WITH summed AS (
    SELECT *, (sum(coalesce(ord_cnt, 0)) OVER (PARTITION BY biz_ymd, center_dlvy))::BIGINT AS ord_sum
    FROM ({FUTURE_PANEL})
), shares AS (SELECT {_KEY}, ord_sum, ord_cnt / nullif(ord_sum, 0) AS ord_ratio FROM summed)
SELECT *,
    {expand_template("lag(ord_sum, #) OVER lane AS ord_sum_d#", _SHARES)},
    {expand_template("lag(ord_ratio, #) OVER lane AS ord_ratio_d#", _SHARES)},
    {expand_template("lag(ord_sum * ord_ratio, #) OVER lane AS ord_cnt_by_ratio_d#", _SHARES)},
    {expand_template("avg(ord_sum) OVER (lane ROWS BETWEEN # PRECEDING AND 1 PRECEDING) AS ord_sum_roll_d#", _SHARES)},
    {expand_template("avg(ord_ratio) OVER (lane ROWS BETWEEN # PRECEDING AND 1 PRECEDING) AS ord_ratio_roll_d#", _SHARES)},
    list_avg([ord_ratio_d7, ord_ratio_d14]) AS ord_ratio_w2_mean,
    list_avg([ord_ratio_d7, ord_ratio_d14, ord_ratio_d21]) AS ord_ratio_w3_mean
FROM shares {_WINDOWS}
"""

PUSH_FEATURES = f"""
WITH sent AS (SELECT biz_ymd, biz_hour, sum(push_cnt) AS messages FROM push_campaigns GROUP BY ALL), exposed AS (
    SELECT {_KEY}, coalesce(messages, 0) AS push_cnt FROM ({FUTURE_PANEL}) LEFT JOIN sent USING (biz_ymd, biz_hour)
)
SELECT *, sum(push_cnt) OVER today AS push_cnt_cum, {expand_template("lag(push_cnt, #) OVER lane AS push_cnt_d#", _PUSHES)}
FROM exposed {_WINDOWS}
"""

CUMULATIVE_PUSH_LAGS = f"""
SELECT {_KEY}, push_cnt_cum, [{expand_template("lag(push_cnt_cum, #) OVER lane", _PUSHES)}] AS push_cnt_cum_d
FROM ({PUSH_FEATURES}) {_WINDOWS}
"""


def _array_columns(suffixes, *prefixes: str) -> str:
    return ", ".join(
        f"[{expand_template(prefix + '#', suffixes)}] AS {prefix}"
        for prefix in prefixes
    )


_FEATURE_JOINS = " ".join(
    f"JOIN ({feature_query}) USING ({_KEY})"
    for feature_query in (
        GOAL_FEATURES,
        CALENDAR_FEATURES,
        HOLIDAY_FLAGS,
        COMPANY_EVENT_FLAGS,
        LAG_FEATURES,
        SMOOTHING_FEATURES,
        CHANGE_FEATURES,
        SHARE_FEATURES,
        PROMOTION_COUNTS,
        MARKETING_FLAGS,
        PUSH_FEATURES,
    )
)

FEATURE_TABLE = f"""
SELECT {_KEY}, ord_cnt, ord_sales, ord_cnt_purehit,
    ar_cnt, ord_ratio_ar, {_array_columns((1, 2, 3), "ord_ratio_ar_w")}, ord_ratio_ar_w2_mean, ord_ratio_ar_w3_mean,
    {_array_columns((2, 3), "ord_pred_cnt_ar_w")},
    month_no, day_of_year, week_no, week_num, weekend_yn, weekday_code, [{expand_template("is_#", WEEKDAYS)}] AS weekday_flags,
    [traditional_holiday_yn, public_holiday_yn, before_holiday, after_holiday] AS holiday_flags,
    flash_sale_yn, themed_week_yn, dlvy_stop_yn, coupon_yn,
    ord_cnt_cum, ord_cnt_d, ord_cnt_cum_d, ord_cnt_roll_d, {_array_columns(_LAGS, "ord_cnt_ewm_d")},
    {_array_columns(_STEPS, "ord_cnt_change_d")}, {_array_columns((1, 2, 3), "ord_cnt_change_w")},
    {_array_columns(_STEPS, "ord_cnt_cum_change_d")}, {_array_columns((1, 2, 3), "ord_cnt_cum_change_w")},
    ord_sum, ord_ratio,
    {_array_columns(_SHARES, "ord_sum_d", "ord_ratio_d", "ord_cnt_by_ratio_d", "ord_sum_roll_d", "ord_ratio_roll_d")},
    ord_ratio_w2_mean, ord_ratio_w3_mean, [{expand_template("promo_#", _PROMOTION_TYPES)}] AS promo_cnts,
    dlvy_stop, ar_live_yn, ar_week_yn, ar_mkt_yn, push_cnt, push_cnt_cum, {_array_columns(_PUSHES, "push_cnt_d")}
FROM ({FUTURE_PANEL}) {_FEATURE_JOINS}
"""

HOUR_ENCODING = f"""
WITH panel AS ({FUTURE_PANEL}), train AS (FROM panel WHERE biz_ymd < {_RUN_DAY}), hours AS (
    SELECT center_dlvy, biz_hour, count(*) AS n, avg(ord_cnt) AS own, 1 / (1 + exp(-(count(*) - 20) / 10)) AS weight
    FROM train GROUP BY ALL
), priors AS (SELECT center_dlvy, avg(ord_cnt) AS overall FROM train GROUP BY ALL)
SELECT center_dlvy, biz_hour, coalesce(n, 0) AS train_rows,
    coalesce(weight * own + (1 - weight) * overall, overall) AS hour_enc
FROM panel LEFT JOIN hours USING (center_dlvy, biz_hour) LEFT JOIN priors USING (center_dlvy)
WHERE biz_ymd = {_RUN_DAY}
"""

BASELINE_SCOREBOARD = f"""
WITH estimates AS (
    SELECT center_dlvy, ord_cnt, ord_pred_cnt_ar_w2, ord_pred_cnt_ar_w3,
        ord_cnt_d[7]::DOUBLE AS ord_cnt_d7, ord_cnt_roll_d[7] AS ord_cnt_roll_d7, ord_cnt_ewm_d7
    FROM ({FUTURE_PANEL}) JOIN ({GOAL_FEATURES}) USING ({_KEY}) JOIN ({LAG_FEATURES}) USING ({_KEY})
        JOIN ({SMOOTHING_FEATURES}) USING ({_KEY})
    WHERE biz_ymd < {_RUN_DAY}
), errors AS (
    SELECT *, forecast - ord_cnt AS gap FROM estimates
    UNPIVOT (
        forecast FOR method IN (ord_pred_cnt_ar_w2, ord_pred_cnt_ar_w3, ord_cnt_d7, ord_cnt_roll_d7, ord_cnt_ewm_d7)
    )
)
SELECT center_dlvy, method, count(*) AS hour_cnt, count(*) FILTER (ord_cnt = 0) AS zero_cnt,
    median(1 - abs(gap) / nullif(ord_cnt, 0)) AS median_accuracy, {r_squared("ord_cnt")} AS r2
FROM errors GROUP BY center_dlvy, method
"""

# Requires an additional view, ``forecasts``, containing the rows of the saved runs being monitored.
RUN_SCORES = f"""
WITH actuals AS (
    FROM (SELECT {_KEY}, ord_cnt::DOUBLE AS ord_cnt, ord_sales, ord_cnt_purehit FROM ({CAMPAIGN_FREE_ORDERS}))
    UNPIVOT (actual FOR measure IN (ord_cnt, ord_sales, ord_cnt_purehit))
), saved AS (
    FROM (
        SELECT {_KEY}, pred_date, pred_hour,
            pred_cnt AS ord_cnt, pred_sales AS ord_sales, pred_cnt_purehit AS ord_cnt_purehit
        FROM forecasts
        WHERE biz_ymd = pred_date AND biz_hour >= pred_hour
            AND (dlvy_stop IS DISTINCT FROM 1 OR center_dlvy <> 'FC3_NON_BASIC')
    ) UNPIVOT (forecast FOR measure IN (ord_cnt, ord_sales, ord_cnt_purehit))
), matched AS (
    SELECT *, forecast - actual AS gap, (
        SELECT avg(past.actual) FROM actuals AS past
        WHERE (past.center_dlvy, past.measure) = (saved.center_dlvy, saved.measure) AND past.biz_ymd < saved.pred_date
    ) AS baseline
    FROM saved JOIN actuals USING ({_KEY}, measure)
)
SELECT pred_date, pred_hour, center_dlvy, measure, count(*) AS hour_cnt, sum(actual) AS actual_total,
    sum(forecast)::BIGINT AS pred_total, sum(abs(gap)) AS abs_gap, sum(abs(baseline - actual)) AS baseline_gap,
    median(if(actual > 0, 1 - abs(gap) / actual, NULL)) AS median_accuracy, {r_squared("actual")} AS r2
FROM matched
GROUP BY pred_date, pred_hour, center_dlvy, measure
"""
