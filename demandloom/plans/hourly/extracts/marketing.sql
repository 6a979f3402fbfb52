-- The hand-kept marketing sheet. A line counts if it is dated yyyy-mm-dd, with or without a time hh:mm:ss.
WITH dated AS (
    SELECT try_cast(left(ymd, 10) AS DATE) AS biz_ymd, marketing_event, dlvy_stop
    FROM {marketing_days}
    WHERE ymd RLIKE r'\A\d\d\d\d-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z'
)
SELECT biz_ymd, marketing_event, dlvy_stop
FROM dated
WHERE biz_ymd >= :start_date
