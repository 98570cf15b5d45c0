WITH {staged_trips},
totals AS (
    SELECT strftime(CAST(pickup_datetime AS DATE), '%Y-%m') AS trip_month, taxi_type, vendor_id,
           count(*) AS trips, sum(total_amount) AS total_revenue
    FROM trips GROUP BY 1, 2, 3
),
names AS (
    SELECT CAST(CODE AS BIGINT) AS code, FEED, min(VALUE) AS vendor_name
    FROM trip_codes WHERE FIELD = 'VENDORID' GROUP BY 1, 2
)
SELECT t.trip_month, t.taxi_type, t.vendor_id, n.vendor_name, t.trips, t.total_revenue
FROM totals t LEFT JOIN names n ON t.vendor_id = n.code AND t.taxi_type = n.FEED
