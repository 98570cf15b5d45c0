staged_yellow AS (
    SELECT
        CAST(VendorID AS BIGINT) AS vendor_id,
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        COALESCE(CAST(CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END AS BIGINT), 0) AS passenger_count,
        (CASE WHEN CAST(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS DECIMAL(28,10)) < 0 THEN CAST(0 AS DECIMAL(28,10)) ELSE CAST(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS DECIMAL(28,10)) END) AS trip_distance,
        CAST(CASE WHEN isnan(RatecodeID) THEN NULL ELSE RatecodeID END AS BIGINT) AS rate_code_id,
        CASE WHEN store_and_fwd_flag = 'Y' THEN 1 ELSE 0 END AS store_and_fwd_flag,
        CAST(PULocationID AS BIGINT) AS pickup_location_id,
        CAST(DOLocationID AS BIGINT) AS dropoff_location_id,
        CAST(payment_type AS BIGINT) AS payment_type,
        CAST(NULL AS BIGINT) AS trip_type,
        (CASE WHEN CAST(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS DECIMAL(28,10)) < 0 THEN CAST(0 AS DECIMAL(28,10)) ELSE CAST(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS DECIMAL(28,10)) END) AS fare_amount,
        (CASE WHEN CAST(CASE WHEN isnan(extra) THEN NULL ELSE extra END AS DECIMAL(28,10)) < 0 THEN CAST(0 AS DECIMAL(28,10)) ELSE CAST(CASE WHEN isnan(extra) THEN NULL ELSE extra END AS DECIMAL(28,10)) END) AS extra,
        (CASE WHEN CAST(CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS DECIMAL(28,10)) < 0 THEN CAST(0 AS DECIMAL(28,10)) ELSE CAST(CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS DECIMAL(28,10)) END) AS mta_tax,
        (CASE WHEN CAST(CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS DECIMAL(28,10)) < 0 THEN CAST(0 AS DECIMAL(28,10)) ELSE CAST(CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS DECIMAL(28,10)) END) AS tip_amount,
        (CASE WHEN CAST(CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS DECIMAL(28,10)) < 0 THEN CAST(0 AS DECIMAL(28,10)) ELSE CAST(CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS DECIMAL(28,10)) END) AS tolls_amount,
        (CASE WHEN CAST(CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS DECIMAL(28,10)) < 0 THEN CAST(0 AS DECIMAL(28,10)) ELSE CAST(CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS DECIMAL(28,10)) END) AS improvement_surcharge,
        (CASE WHEN CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS DECIMAL(28,10)) < 0 THEN CAST(0 AS DECIMAL(28,10)) ELSE CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS DECIMAL(28,10)) END) AS total_amount,
        (CASE WHEN CAST(CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS DECIMAL(28,10)) < 0 THEN CAST(0 AS DECIMAL(28,10)) ELSE CAST(CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS DECIMAL(28,10)) END) AS congestion_surcharge,
        (CASE WHEN CAST(CASE WHEN isnan(Airport_fee) THEN NULL ELSE Airport_fee END AS DECIMAL(28,10)) < 0 THEN CAST(0 AS DECIMAL(28,10)) ELSE CAST(CASE WHEN isnan(Airport_fee) THEN NULL ELSE Airport_fee END AS DECIMAL(28,10)) END) AS airport_fee,
        CAST(NULL AS DECIMAL(28,10)) AS ehail_fee
    FROM yellow_tripdata
    WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
),
staged_green AS (
    SELECT
        CAST(VendorID AS BIGINT) AS vendor_id,
        lpep_pickup_datetime AS pickup_datetime,
        lpep_dropoff_datetime AS dropoff_datetime,
        COALESCE(CAST(CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END AS BIGINT), 0) AS passenger_count,
        (CASE WHEN CAST(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS DECIMAL(28,10)) < 0 THEN CAST(0 AS DECIMAL(28,10)) ELSE CAST(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS DECIMAL(28,10)) END) AS trip_distance,
        CAST(CASE WHEN isnan(RatecodeID) THEN NULL ELSE RatecodeID END AS BIGINT) AS rate_code_id,
        CASE WHEN store_and_fwd_flag = 'Y' THEN 1 ELSE 0 END AS store_and_fwd_flag,
        CAST(PULocationID AS BIGINT) AS pickup_location_id,
        CAST(DOLocationID AS BIGINT) AS dropoff_location_id,
        CAST(CASE WHEN isnan(payment_type) THEN NULL ELSE payment_type END AS BIGINT) AS payment_type,
        CAST(CASE WHEN isnan(trip_type) THEN NULL ELSE trip_type END AS BIGINT) AS trip_type,
        (CASE WHEN CAST(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS DECIMAL(28,10)) < 0 THEN CAST(0 AS DECIMAL(28,10)) ELSE CAST(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS DECIMAL(28,10)) END) AS fare_amount,
        (CASE WHEN CAST(CASE WHEN isnan(extra) THEN NULL ELSE extra END AS DECIMAL(28,10)) < 0 THEN CAST(0 AS DECIMAL(28,10)) ELSE CAST(CASE WHEN isnan(extra) THEN NULL ELSE extra END AS DECIMAL(28,10)) END) AS extra,
        (CASE WHEN CAST(CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS DECIMAL(28,10)) < 0 THEN CAST(0 AS DECIMAL(28,10)) ELSE CAST(CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS DECIMAL(28,10)) END) AS mta_tax,
        (CASE WHEN CAST(CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS DECIMAL(28,10)) < 0 THEN CAST(0 AS DECIMAL(28,10)) ELSE CAST(CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS DECIMAL(28,10)) END) AS tip_amount,
        (CASE WHEN CAST(CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS DECIMAL(28,10)) < 0 THEN CAST(0 AS DECIMAL(28,10)) ELSE CAST(CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS DECIMAL(28,10)) END) AS tolls_amount,
        (CASE WHEN CAST(CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS DECIMAL(28,10)) < 0 THEN CAST(0 AS DECIMAL(28,10)) ELSE CAST(CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS DECIMAL(28,10)) END) AS improvement_surcharge,
        (CASE WHEN CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS DECIMAL(28,10)) < 0 THEN CAST(0 AS DECIMAL(28,10)) ELSE CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS DECIMAL(28,10)) END) AS total_amount,
        (CASE WHEN CAST(CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS DECIMAL(28,10)) < 0 THEN CAST(0 AS DECIMAL(28,10)) ELSE CAST(CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS DECIMAL(28,10)) END) AS congestion_surcharge,
        CAST(NULL AS DECIMAL(28,10)) AS airport_fee,
        (CASE WHEN CAST(CASE WHEN isnan(ehail_fee) THEN NULL ELSE ehail_fee END AS DECIMAL(28,10)) < 0 THEN CAST(0 AS DECIMAL(28,10)) ELSE CAST(CASE WHEN isnan(ehail_fee) THEN NULL ELSE ehail_fee END AS DECIMAL(28,10)) END) AS ehail_fee
    FROM green_tripdata
    WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
),
trips AS (
    SELECT 'YELLOW' AS taxi_type, * FROM staged_yellow
    UNION ALL
    SELECT 'GREEN' AS taxi_type, * FROM staged_green
),
zoned AS (
    SELECT t.*,
        pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
        dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone
    FROM trips t
    LEFT JOIN taxi_zones pz ON t.pickup_location_id = pz.LocationID
    LEFT JOIN taxi_zones dz ON t.dropoff_location_id = dz.LocationID
)
