SELECT strftime(CAST(pickup_datetime AS DATE), '%Y-%m') AS trip_month, upper(trim(dispatching_base_num, ' ')) AS base_num,
       count(*) AS total_trips,
       count(*) FILTER (WHERE PUlocationID IS NULL OR isnan(PUlocationID)) AS missing_pickup_location,
       count(*) FILTER (WHERE SR_Flag = 1) AS shared_trips
FROM fhv_tripdata GROUP BY 1, 2
