WITH {staged_trips},
c AS (
    SELECT taxi_type, pickup_location_id, dropoff_location_id, count(*) AS total_trips,
           sum(total_amount) AS total_revenue
    FROM trips GROUP BY 1, 2, 3
),
r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY taxi_type
                   ORDER BY total_trips DESC, pickup_location_id, dropoff_location_id) AS INTEGER) AS rank
    FROM c
)
SELECT taxi_type, rank, pickup_location_id, dropoff_location_id, total_trips, total_revenue
FROM r WHERE rank <= 20
