-- Parcel orders deferred from the day before. Those booked on the first day were placed before history starts.
SELECT biz_ymd, center_code, delivery_type AS dlvy_type, ord_cnt, ord_sales
FROM {disruptions}
WHERE delivery_type = :parcel_type
  AND biz_ymd > :start_date
  AND biz_ymd <= :end_date
