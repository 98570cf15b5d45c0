WITH {staged_trips},
placed AS (
    SELECT *, row_number() OVER (route ORDER BY fare_amount) AS place, count(*) OVER route AS route_trips
    FROM trips WHERE fare_amount > 0
    WINDOW route AS (PARTITION BY taxi_type, pickup_location_id, dropoff_location_id)
),
usual AS (
    SELECT taxi_type, pickup_location_id, dropoff_location_id, fare_amount AS usual_fare
    FROM placed WHERE place = (route_trips + 1) // 2
)
SELECT taxi_type, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       trip_distance, fare_amount, usual_fare, route_trips
FROM placed JOIN usual USING (taxi_type, pickup_location_id, dropoff_location_id)
WHERE fare_amount > 3 * usual_fare
