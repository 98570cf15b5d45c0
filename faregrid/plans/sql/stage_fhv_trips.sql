SELECT upper(trim(f.dispatching_base_num, ' ')) AS base_num, upper(trim(f.Affiliated_base_number, ' ')) AS affiliated_base_num,
    f.pickup_datetime, f.dropOff_datetime AS dropoff_datetime,
    CAST(CASE WHEN NOT isnan(f.PUlocationID) THEN f.PUlocationID END AS BIGINT) AS pickup_location_id,
    CAST(CASE WHEN NOT isnan(f.DOlocationID) THEN f.DOlocationID END AS BIGINT) AS dropoff_location_id,
    CASE WHEN f.SR_Flag = 1 THEN 1 ELSE 0 END AS shared_ride,
    p.Borough AS pickup_borough, p.Zone AS pickup_zone, p.service_zone AS pickup_service_zone,
    d.Borough AS dropoff_borough, d.Zone AS dropoff_zone, d.service_zone AS dropoff_service_zone, f.source_file
FROM fhv_tripdata f
LEFT JOIN taxi_zones p ON f.PUlocationID = p.LocationID
LEFT JOIN taxi_zones d ON f.DOlocationID = d.LocationID
