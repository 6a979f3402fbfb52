-- Push messages sent or scheduled.
SELECT biz_ymd, biz_hour, push_cnt
FROM {push_campaigns}
WHERE biz_ymd BETWEEN :start_date AND :end_date
