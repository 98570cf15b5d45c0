WITH {staged_trips}
SELECT strftime(CAST(pickup_datetime AS DATE), '%Y-%m') AS trip_month, taxi_type,
       count(*) AS total_trips,
       count(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS negative_duration_trips,
       avg(epoch_us(dropoff_datetime - pickup_datetime) / 60000000.0) FILTER (WHERE dropoff_datetime >= pickup_datetime) AS avg_minutes,
       max(epoch_us(dropoff_datetime - pickup_datetime) / 60000000.0) FILTER (WHERE dropoff_datetime >= pickup_datetime) AS max_minutes
FROM trips WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL GROUP BY 1, 2
