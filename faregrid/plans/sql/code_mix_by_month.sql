WITH {staged_trips},
fields AS (
    SELECT strftime(CAST(pickup_datetime AS DATE), '%Y-%m') AS trip_month, taxi_type, 'VENDORID' AS field, vendor_id AS code FROM trips
    UNION ALL
    SELECT strftime(CAST(pickup_datetime AS DATE), '%Y-%m'), taxi_type, 'RATECODEID', rate_code_id FROM trips
    UNION ALL
    SELECT strftime(CAST(pickup_datetime AS DATE), '%Y-%m'), taxi_type, 'PAYMENT_TYPE', payment_type FROM trips
    UNION ALL
    SELECT strftime(CAST(pickup_datetime AS DATE), '%Y-%m'), taxi_type, 'TRIP_TYPE', trip_type FROM trips WHERE taxi_type = 'GREEN'
),
mix AS (SELECT trip_month, taxi_type, field, code, count(*) AS trips FROM fields GROUP BY 1, 2, 3, 4),
labels AS (SELECT FIELD, CAST(CODE AS BIGINT) AS CODE, FEED, min(VALUE) AS label FROM trip_codes GROUP BY 1, 2, 3)
SELECT m.trip_month, m.taxi_type, m.field, m.code, l.label, m.trips
FROM mix m LEFT JOIN labels l ON m.field = l.FIELD AND m.code = l.CODE AND m.taxi_type = l.FEED
