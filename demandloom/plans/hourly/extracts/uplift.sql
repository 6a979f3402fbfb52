-- Orders credited to push campaigns, planned ones included.
SELECT biz_ymd, biz_hour, center_code, dlvy_type, pure_hit_cnt
FROM {push_campaigns}
WHERE biz_ymd >= :start_date
