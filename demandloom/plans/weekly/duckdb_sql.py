"""DuckDB reference SQL for the weekly queries."""

from demandloom.plans.duckdb_parts import (
    calendar_parts,
    expand_template,
    quartiles,
    r_squared,
)

_KEY = "store, dept, week_date"
_CUTOFF = "DATE '2012-10-01'"
_SALES = "(FROM dept_sales WHERE weekly_sales >= 0)"
_SERIES = "WINDOW series AS (PARTITION BY store, dept ORDER BY week_date)"
_LAGS = range(2, 14)
_MARKDOWNS = [f"markdown{number}" for number in range(1, 6)]
_STORE_CONDITIONS = ["temperature", "fuel_price", *_MARKDOWNS, "cpi", "unemployment"]
_NUMERIC = [
    "store",
    "dept",
    "weekly_sales",
    "isholiday",
    *_STORE_CONDITIONS,
    "store_size",
]
_OBSERVED = [
    *_NUMERIC[3:],
    *("month_no", "day_of_year", "week_no", "week_num"),
    *(f"{measure}_d{lag}" for measure in ("sales", "sales_cum") for lag in _LAGS),
]
_INPUTS = ["store", "dept", *_OBSERVED, "type_code", "store_enc"]
_SALES_STATS = f"""avg(weekly_sales) AS mean_sales, stddev_samp(weekly_sales) AS sd_sales,
    min(weekly_sales) AS min_sales, {quartiles("weekly_sales")}, max(weekly_sales) AS max_sales"""

STAR_LOAD = f"""
SELECT {_KEY}, weekly_sales, isholiday::INT AS isholiday, {expand_template("#", _STORE_CONDITIONS)}, store_type, store_size
FROM {_SALES}
    LEFT JOIN (SELECT DISTINCT * FROM store_weeks) USING (store, week_date, isholiday)
    LEFT JOIN stores USING (store)
"""

_JOIN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{dim_table}' AS side_table,
        (SELECT count(*) FROM dept_sales) AS fact_rows,
        (SELECT count(*) FROM dept_sales LEFT JOIN {dim_table} USING ({join_key})) AS joined_rows,
        (SELECT count(*) FROM dept_sales ANTI JOIN {dim_table} USING ({join_key})) AS unmatched_rows,
        (SELECT count(*) FROM (SELECT {join_key} FROM {dim_table} GROUP BY ALL HAVING count(*) > 1)
            SEMI JOIN dept_sales USING ({join_key})) AS repeated_keys"""
    for dim_table, join_key in (
        ("store_weeks", "store, week_date, isholiday"),
        ("stores", "store"),
    )
)

JOIN_AUDIT = f"SELECT *, joined_rows = fact_rows AS passed FROM ({_JOIN_COUNTS})"

_IMPUTED = f"""
SELECT * REPLACE ({expand_template("coalesce(#, avg(#) OVER ()) AS #", _MARKDOWNS)}),
    list_sum([{expand_template("(# IS NULL AND count(#) OVER () > 0)::INT", _MARKDOWNS)}])::INT AS filled_cnt
FROM ({STAR_LOAD})
"""

MARKDOWN_IMPUTATION = (
    f"SELECT {_KEY}, {expand_template('#', _MARKDOWNS)}, filled_cnt FROM ({_IMPUTED})"
)

HISTORY_FEATURES = f"""
WITH summed AS (
    SELECT {_KEY}, weekly_sales, {calendar_parts("week_date")},
        sum(weekly_sales) OVER (PARTITION BY store, dept, last_day(week_date) ORDER BY week_date) AS sales_cum
    FROM {_SALES}
)
SELECT *, {expand_template("lag(weekly_sales, #) OVER series AS sales_d#", _LAGS)},
    {expand_template("lag(sales_cum, #) OVER series AS sales_cum_d#", _LAGS)},
    (sales_cum_d2 - sales_cum_d3) / nullif(sales_cum_d3, 0) AS change_d2,
    (sales_cum_d4 - sales_cum_d5) / nullif(sales_cum_d6, 0) AS change_d4
FROM summed {_SERIES}
"""

MODEL_MATRIX = f"""
WITH joined AS (
    SELECT {_KEY}, weekly_sales, week_date >= {_CUTOFF} AS is_holdout, {expand_template("#", _OBSERVED)}, store_type
    FROM ({_IMPUTED}) JOIN ({HISTORY_FEATURES}) USING ({_KEY}, weekly_sales)
), complete AS (FROM joined WHERE COLUMNS(*) IS NOT NULL), train AS (FROM complete WHERE NOT is_holdout),
kinds AS (SELECT store_type, row_number() OVER (ORDER BY store_type) - 1 AS place FROM train GROUP BY store_type),
means AS (
    SELECT store, avg(weekly_sales) AS own, 1 / (1 + exp(-(count(*) - 20) / 10)) AS weight FROM train GROUP BY store
)
SELECT complete.* EXCLUDE store_type, coalesce(place, -1)::INT AS type_code,
    coalesce(weight * own, 0) + coalesce(1 - weight, 1) * (SELECT avg(weekly_sales) FROM train) AS store_enc
FROM complete LEFT JOIN kinds USING (store_type) LEFT JOIN means USING (store)
"""

STANDARD_SCALING = f"""
WITH matrix AS ({MODEL_MATRIX}), fitted AS (
    SELECT {expand_template("if(min(#) < max(#), [avg(#), stddev_pop(#)], [min(#), 1]) AS of_#", _INPUTS)}
    FROM matrix WHERE NOT is_holdout
)
SELECT {_KEY}, is_holdout, {expand_template("(# - (SELECT of_#[1] FROM fitted)) / (SELECT of_#[2] FROM fitted) AS z_#", _INPUTS)}
FROM matrix
"""

FEATURE_SELECTION = f"""
WITH train AS (SELECT weekly_sales, {expand_template("#::DOUBLE AS #", _INPUTS)} FROM ({MODEL_MATRIX}) WHERE NOT is_holdout),
related AS (
    SELECT feature, count(*) AS n,
        if(min(x) < max(x) AND min(weekly_sales) < max(weekly_sales), corr(x, weekly_sales), NULL) AS r
    FROM train UNPIVOT (x FOR feature IN ({expand_template("#", _INPUTS)})) GROUP BY feature
)
SELECT feature, r AS pearson_r, r * r * (n - 2) / nullif(1 - r * r, 0) AS f_score,
    (row_number() OVER (ORDER BY round(abs(r), 12) DESC NULLS LAST, feature))::INT AS rank_no, rank_no <= 15 AS selected
FROM (SELECT unnest([{expand_template("'#'", _INPUTS)}]) AS feature) LEFT JOIN related USING (feature)
"""

_PAST_SALES_CTE = (
    f"WITH dept_sales AS (FROM main.dept_sales WHERE week_date < {_CUTOFF})"
)

# The rows a saved model scores and their input features. The predictions cannot be reproduced in SQL.
SAVED_MODEL_INPUTS = f"""
WITH past AS ({_PAST_SALES_CTE} FROM ({STAR_LOAD})), learned AS ({_PAST_SALES_CTE} FROM ({MODEL_MATRIX})),
kept AS ({_PAST_SALES_CTE} FROM ({FEATURE_SELECTION}) WHERE selected), scaling AS (
    SELECT feature, avg(x) AS mean, if(min(x) < max(x), stddev_pop(x), 1) AS deviation
    FROM (SELECT {expand_template("#::DOUBLE AS #", _INPUTS)} FROM learned) UNPIVOT (x FOR feature IN ({expand_template("#", _INPUTS)}))
    GROUP BY feature
), later AS (
    SELECT {_KEY}, weekly_sales, {expand_template("#", _OBSERVED)}, store_type
    FROM (SELECT * REPLACE ({expand_template("coalesce(#, (SELECT avg(#) FROM past)) AS #", _MARKDOWNS)}) FROM ({STAR_LOAD}))
        JOIN ({HISTORY_FEATURES}) USING ({_KEY}, weekly_sales)
    WHERE week_date >= {_CUTOFF}
), encoded AS (
    SELECT * REPLACE (
        coalesce(type_code, -1) AS type_code, coalesce(store_enc, (SELECT avg(weekly_sales) FROM learned)) AS store_enc
    )
    FROM (FROM later WHERE COLUMNS(*) IS NOT NULL)
        LEFT JOIN (SELECT DISTINCT store_type, type_code FROM learned JOIN stores USING (store)) USING (store_type)
        LEFT JOIN (SELECT DISTINCT store, store_enc FROM learned) USING (store)
), scaled AS (
    SELECT {_KEY}, list(feature ORDER BY rank_no) AS features, list((x - mean) / deviation ORDER BY rank_no) AS z_values
    FROM (
        SELECT {_KEY}, unnest([{expand_template("'#'", _INPUTS)}]) AS feature, unnest([{expand_template("#::DOUBLE", _INPUTS)}]) AS x
        FROM encoded
    ) JOIN kept USING (feature) JOIN scaling USING (feature)
    GROUP BY {_KEY}
)
SELECT {_KEY}, weekly_sales, features IS NOT NULL AS scored, features, z_values
FROM later LEFT JOIN scaled USING ({_KEY})
"""

CV_FOLDS = f"""
SELECT {_KEY}, row_number() OVER (ORDER BY {_KEY}) AS row_no, (ntile(5) OVER (ORDER BY {_KEY}) - 1)::INT AS fold_no
FROM ({MODEL_MATRIX}) WHERE NOT is_holdout
"""

BASELINE_HOLDOUT = f"""
SELECT *, pred_cnt - weekly_sales AS gap, 1 - abs(pred_cnt - weekly_sales) / nullif(weekly_sales, 0) AS accuracy
FROM (SELECT {_KEY}, weekly_sales, trunc(lag(weekly_sales, 2) OVER series)::BIGINT AS pred_cnt FROM {_SALES} {_SERIES})
WHERE week_date >= {_CUTOFF} AND pred_cnt IS NOT NULL
"""

HOLDOUT_SCORES = f"""
WITH holdout AS ({BASELINE_HOLDOUT})
SELECT store, count(*) AS row_cnt, count(*) FILTER (weekly_sales = 0) AS zero_cnt, median(accuracy) AS median_accuracy,
    (SELECT median(accuracy) FROM holdout) AS overall_median, avg(median(accuracy)) OVER () AS macro_accuracy,
    (SELECT {r_squared("weekly_sales")} FROM holdout) AS overall_r2
FROM holdout GROUP BY store
"""

_RANKED_STORES = f"""
WITH scores AS (FROM ({HOLDOUT_SCORES}) WHERE median_accuracy IS NOT NULL)
SELECT 'best' AS list_name, (row_number() OVER (ORDER BY median_accuracy DESC, store))::INT AS rank_no,
    store, median_accuracy
FROM scores
UNION ALL SELECT 'worst', (row_number() OVER (ORDER BY median_accuracy, store))::INT, store, median_accuracy FROM scores
"""

STORE_RANKING = (
    f"SELECT * FROM ({_RANKED_STORES}) WHERE rank_no <= if(list_name = 'best', 20, 5)"
)

COHORT_ERRORS = f"""
WITH members AS (
    SELECT list_name AS cohort, store, round(gap * 1e6)::HUGEINT AS millionths
    FROM ({BASELINE_HOLDOUT}) JOIN ({_RANKED_STORES}) USING (store) WHERE rank_no <= 10
), ranged AS (
    SELECT *, min(millionths) OVER (PARTITION BY cohort) AS low, max(millionths) OVER (PARTITION BY cohort) AS high
    FROM members
)
SELECT cohort, store, if(low = high, 0, least(30 * (millionths - low) // (high - low), 29))::INT AS bin_no,
    low / 1e6 AS gap_min, high / 1e6 AS gap_max, count(*) AS row_cnt
FROM ranged GROUP BY ALL
"""

WORST_STORE_SERIES = f"""
SELECT {_KEY}, unnest(['actual', 'forecast']) AS line_name, unnest([weekly_sales, pred_cnt]) AS amount
FROM ({BASELINE_HOLDOUT}) JOIN ({_RANKED_STORES}) USING (store) WHERE list_name = 'worst' AND rank_no = 1
"""

_STAR_COLUMNS = [*_NUMERIC, "week_date", "store_type"]

NULL_COUNTS = f"""
SELECT unnest([{expand_template("'#'", _STAR_COLUMNS)}]) AS column_name,
    unnest([{expand_template("count(*) - count(#)", _STAR_COLUMNS)}]) AS null_cnt, count(*) AS row_cnt
FROM ({STAR_LOAD})
"""

CORRELATION_MATRIX = f"""
WITH cells AS (
    SELECT [{expand_template("#::DOUBLE", _NUMERIC)}] AS numbers, unnest(range(196)) AS cell FROM ({_IMPUTED})
), related AS (
    SELECT cell, count(*) AS pairs, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson_r
    FROM (SELECT cell, numbers[cell // 14 + 1] AS x, numbers[cell % 14 + 1] AS y FROM cells)
    WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY cell
)
SELECT names[cell // 14 + 1] AS column_a, names[cell % 14 + 1] AS column_b, coalesce(pairs, 0) AS pair_cnt, pearson_r
FROM (SELECT [{expand_template("'#'", _NUMERIC)}] AS names, unnest(range(196)) AS cell) LEFT JOIN related USING (cell)
"""

SALES_TREND = f"""
SELECT 'week' AS grain, week_date AS period_date, dayname(week_date) AS day_name,
    count(*) AS row_cnt, sum(weekly_sales) AS total_sales
FROM {_SALES} GROUP BY week_date
UNION ALL
SELECT 'month', date_trunc('month', week_date)::DATE, NULL, count(*), sum(weekly_sales) FROM {_SALES} GROUP BY 2
"""

HOLIDAY_SUMMARY = f"SELECT isholiday::INT AS isholiday, count(*) AS row_cnt, {_SALES_STATS} FROM {_SALES} GROUP BY 1"

STORE_TYPE_BOXES = f"""
WITH typed AS (FROM {_SALES} JOIN stores USING (store) WHERE store_type IS NOT NULL),
boxes AS (SELECT store_type, {quartiles("weekly_sales")} FROM typed GROUP BY store_type), fenced AS (
    SELECT *, weekly_sales BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inlier
    FROM typed JOIN boxes USING (store_type)
)
SELECT store_type, count(*) AS row_cnt, trunc(avg(weekly_sales))::BIGINT AS mean_sales, q1, q2, q3,
    min(weekly_sales) FILTER (inlier) AS whisker_low, max(weekly_sales) FILTER (inlier) AS whisker_high,
    count(*) FILTER (NOT inlier) AS outlier_cnt
FROM fenced GROUP BY store_type, q1, q2, q3
"""

STORE_SIZE_SALES = f"""
SELECT store, store_size, count(*) AS row_cnt,
    min(weekly_sales) AS min_sales, avg(weekly_sales) AS mean_sales, max(weekly_sales) AS max_sales
FROM {_SALES} JOIN stores USING (store) WHERE store_size IS NOT NULL GROUP BY ALL
"""

RAW_SALES_OVERVIEW = f"""
SELECT count(*) AS row_cnt, count(DISTINCT store) AS store_cnt, count(DISTINCT dept) AS dept_cnt,
    count(weekly_sales) AS sales_cnt, count(*) FILTER (weekly_sales >= 0) AS kept_cnt, {_SALES_STATS}
FROM dept_sales
"""
