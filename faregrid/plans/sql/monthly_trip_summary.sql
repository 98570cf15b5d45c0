WITH {staged_trips},
m AS (
    SELECT strftime(CAST(pickup_datetime AS DATE), '%Y-%m') AS trip_month, taxi_type,
           count(*) AS total_trips,
           CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
           sum(trip_distance) AS total_trip_distance,
           sum(fare_amount) AS total_fare_amount,
           sum(tip_amount) AS total_tip_amount,
           sum(total_amount) AS total_revenue
    FROM trips GROUP BY 1, 2
)
SELECT upper(sha256(coalesce(trip_month, '') || taxi_type)) AS trip_id, trip_month, total_trips,
       total_passengers, total_trip_distance, total_fare_amount, total_tip_amount, total_revenue, taxi_type
FROM m ORDER BY trip_month NULLS LAST, taxi_type
