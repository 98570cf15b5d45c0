WITH {staged_trips},
d AS (
    SELECT taxi_type, CAST(pickup_datetime AS DATE) AS trip_date, count(*) AS trips_day
    FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2
)
SELECT a.taxi_type, a.trip_date, a.trips_day, CAST(sum(b.trips_day) AS BIGINT) AS trips_7d
FROM d a JOIN d b ON a.taxi_type = b.taxi_type AND b.trip_date BETWEEN a.trip_date - 6 AND a.trip_date
GROUP BY 1, 2, 3
