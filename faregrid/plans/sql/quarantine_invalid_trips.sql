SELECT 'YELLOW' AS taxi_type, source_file, tpep_pickup_datetime AS pickup_datetime,
       CAST(PULocationID AS BIGINT) AS pickup_location_id, CAST(DOLocationID AS BIGINT) AS dropoff_location_id,
       CASE WHEN PULocationID IS NULL AND DOLocationID IS NULL THEN 'missing_both'
            WHEN PULocationID IS NULL THEN 'missing_pickup_location' ELSE 'missing_dropoff_location' END AS reason
FROM yellow_tripdata WHERE PULocationID IS NULL OR DOLocationID IS NULL
UNION ALL
SELECT 'GREEN', source_file, lpep_pickup_datetime, CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT),
       CASE WHEN PULocationID IS NULL AND DOLocationID IS NULL THEN 'missing_both'
            WHEN PULocationID IS NULL THEN 'missing_pickup_location' ELSE 'missing_dropoff_location' END
FROM green_tripdata WHERE PULocationID IS NULL OR DOLocationID IS NULL
