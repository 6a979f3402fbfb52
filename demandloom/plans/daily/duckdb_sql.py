"""DuckDB reference SQL that defines the expected results of the order line queries."""

from demandloom.plans.duckdb_parts import (
    WEEKDAYS,
    calendar_parts,
    expand_template,
    quartiles,
    r_squared,
    ewma,
    weekday_flags,
)

_LAGS, _MONTHS = range(1, 30), range(1, 13)
_IN_BACKTEST = "target_date BETWEEN DATE '2016-12-01' AND DATE '2016-12-30'"
_WEEKDAY_WINDOW = (
    "WINDOW lane AS (PARTITION BY warehouse, isodow(target_date) ORDER BY target_date)"
)

_VALIDATED_LINES = """
WITH trimmed AS (SELECT *, trim(order_qty, ' ') AS qty_text, trim(order_date, ' ') AS date_text FROM demand_lines),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(qty_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(qty_text AS DOUBLE) END AS amount,
        CASE WHEN regexp_full_match(date_text, '[0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2}')
            THEN try_strptime(date_text, ['%Y/%m/%d', '%Y-%m-%d'])::DATE END AS target_date
    FROM trimmed
)
SELECT *, CASE
    WHEN coalesce(qty_text, '') = '' THEN 'missing_qty'
    WHEN amount IS NULL OR abs(amount) >= 1e15 THEN 'bad_qty'
    WHEN coalesce(date_text, '') = '' THEN 'missing_date'
    WHEN target_date IS NULL THEN 'bad_date'
    WHEN year(target_date) NOT BETWEEN 2012 AND 2016 THEN 'out_of_range'
END AS reason
FROM parsed
"""

CLEAN_LINES = f"""
SELECT {expand_template("nullif(#, '') AS #", ("prd_code", "warehouse", "category"))}, target_date, trunc(amount)::BIGINT AS qty
FROM ({_VALIDATED_LINES}) WHERE reason IS NULL
"""

LINE_REJECTS = f"""
SELECT coalesce(warehouse, '') AS warehouse, reason, count(*) AS line_cnt
FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL GROUP BY 1, 2
"""

DEMAND_PANEL = f"""
SELECT warehouse, target_date, sum(qty)::BIGINT AS demand FROM ({CLEAN_LINES}) WHERE warehouse IS NOT NULL GROUP BY ALL
"""

_MONTH_TO_DATE = f"""
SELECT *, (sum(demand) OVER (this_month ORDER BY target_date))::BIGINT AS demand_cum,
    (sum(demand) OVER this_month)::BIGINT AS month_total
FROM ({DEMAND_PANEL}) WINDOW this_month AS (PARTITION BY warehouse, year(target_date), month(target_date))
"""

CALENDAR_FEATURES = f"""
SELECT warehouse, target_date, {calendar_parts("target_date")}, (isodow(target_date) - 1)::INT AS weekday_no,
    (isodow(target_date) > 5)::INT AS weekend_yn, {weekday_flags("target_date")}, dayname(target_date) AS day_name,
    date_trunc('month', target_date)::DATE AS month_start, demand_cum
FROM ({_MONTH_TO_DATE})
"""

LAG_FEATURES = f"""
SELECT warehouse, target_date,
    [{expand_template("lag(demand, #) OVER lane", _LAGS)}] AS demand_d,
    [{expand_template("lag(demand_cum, #) OVER lane", _LAGS)}] AS demand_cum_d,
    [{expand_template("avg(demand) OVER (lane ROWS BETWEEN # PRECEDING AND 1 PRECEDING)", _LAGS)}] AS demand_roll_d
FROM ({_MONTH_TO_DATE}) {_WEEKDAY_WINDOW}
"""

SMOOTHING_FEATURES = f"""
SELECT warehouse, target_date, {expand_template(ewma("past", "#") + " AS demand_ewm_d#", _LAGS)}
FROM (
    SELECT *, list(demand::DOUBLE) OVER (lane ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS past
    FROM ({DEMAND_PANEL}) {_WEEKDAY_WINDOW}
)
"""

RATIO_FEATURES = f"""
WITH lagged AS (
    SELECT *, demand / nullif(demand_cum, 0) AS ratio_day,
        {expand_template("lag(demand_cum, #) OVER lane AS c#", (*range(1, 8), 14))}
    FROM ({_MONTH_TO_DATE}) {_WEEKDAY_WINDOW}
)
SELECT warehouse, target_date, month_total, ratio_day,
    (c1 - c2) / nullif(c2, 0) AS change_d1, (c2 - c3) / nullif(c3, 0) AS change_d2,
    (c4 - c5) / nullif(c5, 0) AS change_d4,
    (c6 - c7) / nullif(c6, 0) AS change_d6, (c14 - c7) / nullif(c6, 0) AS change_d14,
    {expand_template("lag(ratio_day, #) OVER lane AS ratio_w#", range(1, 8))}
FROM lagged {_WEEKDAY_WINDOW}
"""

FEATURE_TABLE = f"""
SELECT * EXCLUDE (day_name, month_start, demand_cum, month_total, ratio_day)
FROM ({DEMAND_PANEL})
    JOIN ({CALENDAR_FEATURES}) USING (warehouse, target_date)
    JOIN ({LAG_FEATURES}) USING (warehouse, target_date)
    JOIN (SELECT warehouse, target_date, [{expand_template("demand_ewm_d#", _LAGS)}] AS demand_ewm_d FROM ({SMOOTHING_FEATURES}))
        USING (warehouse, target_date)
    JOIN ({RATIO_FEATURES}) USING (warehouse, target_date)
"""

BACKTEST_ENCODINGS = f"""
WITH panel AS ({DEMAND_PANEL}), totals AS (
    SELECT forecast_day, warehouse, count(*) FILTER (target_date < forecast_day) AS train_rows,
        sum(demand) FILTER (target_date < forecast_day) AS train_sum
    FROM (SELECT DISTINCT target_date AS forecast_day FROM panel WHERE {_IN_BACKTEST})
        JOIN panel ON target_date <= forecast_day
    GROUP BY ALL
), weighed AS (
    SELECT *, 1 / (1 + exp(-(train_rows - 20) / 10)) AS weight,
        sum(train_sum) OVER origin / nullif(sum(train_rows) OVER origin, 0) AS overall,
        rank() OVER (PARTITION BY forecast_day, train_rows > 0 ORDER BY warehouse) AS place
    FROM totals WINDOW origin AS (PARTITION BY forecast_day)
)
SELECT forecast_day, warehouse, train_rows, if(train_rows > 0, place - 1, NULL)::INT AS warehouse_label_enc,
    if(train_rows > 0, weight * train_sum / train_rows + (1 - weight) * overall, overall) AS warehouse_target_enc
FROM weighed
"""

SEQUENCE_WINDOWS = f"""
WITH ranged AS (
    SELECT *, {expand_template("#(demand) OVER (PARTITION BY warehouse) AS demand_#", ("min", "max"))}
    FROM ({DEMAND_PANEL}) WHERE target_date < DATE '2016-12-01'
), scaled AS (
    SELECT *, coalesce((demand - demand_min) / nullif(demand_max - demand_min, 0), 0) AS next_value FROM ranged
),
cut AS (
    SELECT *, [{expand_template("lag(next_value, #) OVER series", range(10, 0, -1))}] AS inputs
    FROM scaled WINDOW series AS (PARTITION BY warehouse ORDER BY target_date) QUALIFY row_number() OVER series > 10
)
SELECT warehouse, target_date, inputs, next_value,
    row_number() OVER (series ORDER BY target_date) > count(*) OVER series * 8 // 10 AS is_test, demand_min, demand_max
FROM cut WINDOW series AS (PARTITION BY warehouse)
"""

BASELINE_BACKTEST = f"""
SELECT *, pred_cnt - demand AS gap, 1 - abs(pred_cnt - demand) / nullif(demand, 0) AS accuracy,
    (demand >= 1000 AND pred_cnt > 0) IS TRUE AS scorable
FROM (
    SELECT *, trunc(avg(demand) OVER (lane ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING))::BIGINT AS pred_cnt
    FROM ({DEMAND_PANEL}) {_WEEKDAY_WINDOW}
)
WHERE {_IN_BACKTEST}
"""

BACKTEST_SCORES = f"""
WITH scored AS (FROM ({BASELINE_BACKTEST}) WHERE scorable)
SELECT warehouse, count(*) AS day_cnt, median(accuracy) AS median_accuracy, {r_squared("demand")} AS r2,
    (SELECT {r_squared("demand")} FROM scored) AS overall_r2
FROM scored GROUP BY warehouse
"""

ERROR_HISTOGRAM = f"""
SELECT warehouse, if(gap_min = gap_max, 0, least(30 * (gap - gap_min) // (gap_max - gap_min), 29))::INT AS bin_no,
    gap_min, gap_max, count(*) AS day_cnt
FROM (
    SELECT *, min(gap) OVER () AS gap_min, max(gap) OVER () AS gap_max FROM ({BASELINE_BACKTEST}) WHERE gap IS NOT NULL
)
GROUP BY ALL
"""

PRODUCT_BACKTEST = f"""
WITH days AS (
    SELECT prd_code, warehouse, target_date, sum(qty)::BIGINT AS actual
    FROM ({CLEAN_LINES}) WHERE prd_code IS NOT NULL AND warehouse IS NOT NULL GROUP BY ALL
), errors AS (
    SELECT *, abs(trunc(avg(actual) OVER lane)::BIGINT - actual) AS miss FROM days
    WINDOW lane AS (
        PARTITION BY prd_code, warehouse, isodow(target_date) ORDER BY target_date
        ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    )
)
SELECT prd_code, warehouse, count(*) AS day_cnt, sum(actual)::BIGINT AS demand, sum(miss)::BIGINT AS abs_gap,
    median(1 - miss / nullif(actual, 0)) AS median_accuracy
FROM errors WHERE {_IN_BACKTEST} AND miss IS NOT NULL GROUP BY ALL
"""

ASSORTMENT = f"""
SELECT coalesce(warehouse, '') AS warehouse, count(*) AS line_cnt, coalesce(sum(qty), 0)::BIGINT AS demand,
    count(DISTINCT category) AS category_cnt, count(DISTINCT prd_code) AS product_cnt
FROM ({CLEAN_LINES}) AS lines
GROUP BY ROLLUP (lines.warehouse) HAVING lines.warehouse IS NOT NULL OR grouping(lines.warehouse) = 1
"""

PRODUCT_COUNTS = f"""
SELECT category, prd_code, count(*) AS line_cnt, sum(qty)::BIGINT AS demand
FROM ({CLEAN_LINES}) WHERE category IS NOT NULL AND prd_code IS NOT NULL GROUP BY ALL
"""

TOP_LISTS = f"""
WITH lines AS ({CLEAN_LINES}), amounts (list_name, code, amount) AS (
    SELECT 'category_by_products', category, count(DISTINCT prd_code) FROM lines GROUP BY category
    UNION ALL SELECT 'category_by_demand', category, sum(qty) FROM lines GROUP BY category
    UNION ALL SELECT 'product_by_demand', prd_code, sum(qty) FROM lines GROUP BY prd_code
)
SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY amount DESC, code))::INT AS rank_no,
    code, amount::BIGINT AS amount
FROM amounts WHERE code IS NOT NULL QUALIFY rank_no <= 10
"""

QUANTITY_HISTOGRAM = f"""
WITH ranged AS (
    SELECT *, {expand_template("#(qty) OVER (PARTITION BY warehouse) AS qty_#", ("min", "max"))}
    FROM ({CLEAN_LINES}) WHERE warehouse IS NOT NULL AND qty < 10000
), filled AS (
    SELECT warehouse, if(qty_min = qty_max, 0, least(30 * (qty - qty_min) // (qty_max - qty_min), 29)) AS bin_no,
        count(*) AS lines
    FROM ranged GROUP BY ALL
), bins AS (SELECT *, unnest(range(30)) AS bin_no FROM (SELECT DISTINCT warehouse, qty_min, qty_max FROM ranged))
SELECT warehouse, bin_no::INT AS bin_no, qty_min, qty_max, coalesce(lines, 0) AS line_cnt
FROM bins LEFT JOIN filled USING (warehouse, bin_no)
"""

QUANTITY_BOXES = f"""
WITH lines AS ({CLEAN_LINES}), viewed (view_name, warehouse, season_no, qty) AS (
    SELECT 'weekday', warehouse, isodow(target_date) - 1, qty FROM lines WHERE warehouse IS NOT NULL
    UNION ALL
    SELECT 'weekday_small', warehouse, isodow(target_date) - 1, qty FROM lines
    WHERE warehouse IS NOT NULL AND qty < 10000
    UNION ALL
    SELECT 'month', '', month(target_date), qty FROM lines
), boxes AS (SELECT view_name, warehouse, season_no, {quartiles("qty")} FROM viewed GROUP BY ALL), fenced AS (
    SELECT *, qty BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inlier
    FROM viewed JOIN boxes USING (view_name, warehouse, season_no)
)
SELECT view_name, warehouse, season_no::INT AS season_no, count(*) AS line_cnt, q1, q2, q3,
    min(qty) FILTER (inlier) AS whisker_low, max(qty) FILTER (inlier) AS whisker_high,
    count(*) FILTER (NOT inlier) AS outlier_cnt
FROM fenced GROUP BY ALL
"""

SEASONAL_MEANS = f"""
WITH lines AS ({CLEAN_LINES})
SELECT 'weekday' AS season, (isodow(target_date) - 1)::INT AS season_no, count(*) AS line_cnt, avg(qty) AS mean_qty
FROM lines GROUP BY 2
UNION ALL SELECT 'month', month(target_date)::INT, count(*), avg(qty) FROM lines GROUP BY 2
"""

SEASON_CROSSTAB = f"""
SELECT warehouse,
    {expand_template("(sum(qty) FILTER (month(target_date) = #))::BIGINT AS sum_m#", _MONTHS)},
    {expand_template("trunc(avg(qty) FILTER (month(target_date) = #))::BIGINT AS mean_m#", _MONTHS)},
    {expand_template("trunc(avg(qty) FILTER (lower(dayname(target_date)) = '#'))::BIGINT AS mean_#", WEEKDAYS)}
FROM ({CLEAN_LINES}) WHERE warehouse IS NOT NULL GROUP BY warehouse
"""

MONTHLY_DEMAND = f"""
SELECT warehouse, date_trunc('month', target_date)::DATE AS month_start, sum(demand)::BIGINT AS demand
FROM ({DEMAND_PANEL}) GROUP BY ALL
"""

_YEAR_MONTHS = [
    f"{year}_{month:02d}" for year in range(2012, 2017) for month in _MONTHS
]

MONTHLY_CROSSTAB = f"""
SELECT warehouse, {expand_template("max(demand) FILTER (strftime(month_start, '%Y_%m') = '#') AS m#", _YEAR_MONTHS)}
FROM ({MONTHLY_DEMAND}) GROUP BY warehouse
"""

MONTHLY_SUMMARY = f"""
SELECT warehouse, trunc(COLUMNS(* EXCLUDE warehouse))::BIGINT
FROM (
    SELECT warehouse, count(*) AS month_cnt, avg(demand) AS mean_demand, stddev_samp(demand) AS sd_demand,
        min(demand) AS min_demand, {quartiles("demand")}, max(demand) AS max_demand
    FROM ({MONTHLY_DEMAND}) GROUP BY warehouse
)
"""
