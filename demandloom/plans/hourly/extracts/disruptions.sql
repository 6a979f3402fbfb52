-- Hours in which a region ran short of capacity (is_continuity 1) or was only warned (0).
SELECT biz_ymd, biz_hour, region_group_code, is_continuity
FROM {disruptions}
WHERE biz_ymd BETWEEN :start_date AND :end_date
