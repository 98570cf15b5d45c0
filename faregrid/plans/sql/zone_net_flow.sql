WITH {staged_trips},
roles AS (
    SELECT strftime(CAST(pickup_datetime AS DATE), '%Y-%m') AS trip_month, taxi_type, pickup_location_id AS location_id, 1 AS p, 0 AS d FROM trips
    UNION ALL
    SELECT strftime(CAST(pickup_datetime AS DATE), '%Y-%m'), taxi_type, dropoff_location_id, 0, 1 FROM trips
),
flow AS (
    SELECT trip_month, taxi_type, location_id, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs
    FROM roles GROUP BY 1, 2, 3
)
SELECT f.trip_month, f.taxi_type, f.location_id, z.Borough AS borough, z.Zone AS zone, f.pickups, f.dropoffs,
       f.pickups - f.dropoffs AS net_flow
FROM flow f LEFT JOIN taxi_zones z ON f.location_id = z.LocationID
