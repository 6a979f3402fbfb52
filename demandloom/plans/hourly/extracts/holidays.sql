-- Public holidays and company events. There is no end date: a coming holiday already shapes today's demand.
SELECT ymd AS biz_ymd, holiday
FROM {holidays}
WHERE ymd >= :start_date
