WITH {staged_trips},
c AS (
    SELECT strftime(CAST(pickup_datetime AS DATE), '%Y-%m') AS trip_month, taxi_type, pickup_location_id,
           count(*) AS total_trips
    FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
),
r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY trip_month, taxi_type
                                     ORDER BY total_trips DESC, pickup_location_id) AS INTEGER) AS rank
    FROM c
)
SELECT r.trip_month, r.taxi_type, r.rank, r.pickup_location_id, z.Zone AS pickup_zone, r.total_trips
FROM r LEFT JOIN taxi_zones z ON r.pickup_location_id = z.LocationID
WHERE r.rank <= 10
