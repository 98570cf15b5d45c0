WITH {staged_trips}
SELECT strftime(CAST(pickup_datetime AS DATE), '%Y-%m') AS trip_month, taxi_type, payment_type,
       count(*) AS trips, sum(tip_amount) AS total_tip, sum(fare_amount) AS total_fare,
       CASE WHEN sum(fare_amount) = 0 THEN NULL
            ELSE CAST(sum(tip_amount) AS DOUBLE) / CAST(sum(fare_amount) AS DOUBLE) END AS tip_rate
FROM trips GROUP BY 1, 2, 3
