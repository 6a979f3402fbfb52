-- Promotion periods that had not ended when history starts.
SELECT event_code, promo_type, period_from, period_to
FROM {promotions}
WHERE period_to >= :start_date
