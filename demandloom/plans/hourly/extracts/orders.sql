-- Orders and sales per region and hour.
SELECT biz_ymd, biz_hour, region_group_code, ord_cnt, ord_sales
FROM {hourly_orders}
WHERE biz_ymd BETWEEN :start_date AND :end_date
