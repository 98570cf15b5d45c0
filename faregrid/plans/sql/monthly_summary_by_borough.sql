WITH {staged_trips}
SELECT strftime(CAST(pickup_datetime AS DATE), '%Y-%m') AS trip_month, taxi_type, pickup_borough,
       count(*) AS total_trips, sum(total_amount) AS total_revenue
FROM zoned GROUP BY 1, 2, 3
