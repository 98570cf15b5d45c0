WITH {staged_trips},
days AS (SELECT CAST(d AS DATE) AS trip_date FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) r(d)),
feed_days AS (
    SELECT 'YELLOW' AS taxi_type, trip_date FROM days
    UNION ALL
    SELECT 'GREEN', trip_date FROM days
)
SELECT f.taxi_type, f.trip_date FROM feed_days f
WHERE NOT EXISTS (
    SELECT 1 FROM trips t WHERE t.taxi_type = f.taxi_type AND CAST(t.pickup_datetime AS DATE) = f.trip_date
)
