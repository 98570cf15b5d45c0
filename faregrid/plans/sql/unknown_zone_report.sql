WITH {staged_trips},
roles AS (
    SELECT taxi_type, 'pickup' AS role, pickup_location_id AS location_id FROM trips
    UNION ALL
    SELECT taxi_type, 'dropoff', dropoff_location_id FROM trips
)
SELECT taxi_type, role, location_id, count(*) AS trips FROM roles
WHERE location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY 1, 2, 3
