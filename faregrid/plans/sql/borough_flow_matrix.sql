WITH {staged_trips}
SELECT strftime(CAST(pickup_datetime AS DATE), '%Y-%m') AS trip_month, taxi_type, pickup_borough,
       dropoff_borough, count(*) AS trips
FROM zoned GROUP BY 1, 2, 3, 4
