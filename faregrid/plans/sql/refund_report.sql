WITH raw AS (
    SELECT 'YELLOW' AS taxi_type, strftime(CAST(tpep_pickup_datetime AS DATE), '%Y-%m') AS trip_month,
           total_amount, fare_amount FROM yellow_tripdata
    UNION ALL
    SELECT 'GREEN', strftime(CAST(lpep_pickup_datetime AS DATE), '%Y-%m'), total_amount, fare_amount FROM green_tripdata
)
SELECT taxi_type, trip_month,
       count(*) FILTER (WHERE total_amount < 0) AS refund_trips,
       CAST(sum(CAST(total_amount AS DECIMAL(28,10))) FILTER (WHERE total_amount < 0) AS DECIMAL(38,10)) AS refund_amount,
       count(*) FILTER (WHERE fare_amount < 0) AS negative_fare_trips
FROM raw WHERE total_amount < 0 OR fare_amount < 0
GROUP BY 1, 2
