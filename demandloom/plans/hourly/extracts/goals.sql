-- Orders planned per day, centre and delivery type.
SELECT biz_ymd, center_cd AS center_code, dlvy_type, ar_cnt
FROM {order_goals}
WHERE biz_ymd BETWEEN :start_date AND :end_date
