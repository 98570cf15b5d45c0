WITH amounts AS (
    SELECT 'YELLOW' AS taxi_type, tpep_pickup_datetime AS pickup, total_amount,
        [fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, Airport_fee] AS parts
    FROM yellow_tripdata
    UNION ALL
    SELECT 'GREEN', lpep_pickup_datetime, total_amount,
        [fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, ehail_fee]
    FROM green_tripdata
), differences AS (
    SELECT taxi_type, strftime(pickup, '%Y-%m') AS trip_month, CAST(total_amount AS DECIMAL(28,10)) - coalesce(
        list_sum([CAST(p AS DECIMAL(28,10)) FOR p IN parts IF p IS NOT NULL AND NOT isnan(p)]), 0) AS difference
    FROM amounts WHERE total_amount IS NOT NULL AND NOT isnan(total_amount)
)
SELECT taxi_type, trip_month, count(*) AS trips, count(*) FILTER (difference >= 0.01) AS overcharged_trips,
    count(*) FILTER (difference <= -0.01) AS undercharged_trips, CAST(sum(difference) AS DECIMAL(38,10)) AS net_difference
FROM differences GROUP BY ALL
