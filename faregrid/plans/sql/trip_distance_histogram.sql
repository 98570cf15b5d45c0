WITH {staged_trips}
SELECT taxi_type, CAST(CASE WHEN trip_distance >= 50 THEN 50 ELSE floor(trip_distance) END AS INTEGER) AS distance_bucket,
       count(*) AS trips
FROM trips GROUP BY 1, 2
