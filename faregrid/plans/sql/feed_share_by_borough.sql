WITH {staged_trips},
every AS (
    SELECT taxi_type, pickup_datetime, pickup_location_id AS zone_id FROM trips
    UNION ALL
    SELECT 'FHV', pickup_datetime, CAST(CASE WHEN NOT isnan(PUlocationID) THEN PUlocationID END AS BIGINT) FROM fhv_tripdata
)
SELECT strftime(pickup_datetime, '%Y-%m') AS trip_month, Borough AS pickup_borough,
    count(*) FILTER (taxi_type = 'YELLOW') AS yellow_trips, count(*) FILTER (taxi_type = 'GREEN') AS green_trips,
    count(*) FILTER (taxi_type = 'FHV') AS fhv_trips,
    avg(CAST(taxi_type = 'YELLOW' AS INT)) AS yellow_share, avg(CAST(taxi_type = 'GREEN' AS INT)) AS green_share,
    avg(CAST(taxi_type = 'FHV' AS INT)) AS fhv_share
FROM every LEFT JOIN taxi_zones ON zone_id = LocationID
GROUP BY ALL
