SELECT 'yellow_tripdata' AS table_name, 'VendorID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "VendorID" IS NULL) AS null_count FROM yellow_tripdata
UNION ALL
SELECT 'yellow_tripdata' AS table_name, 'tpep_pickup_datetime' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "tpep_pickup_datetime" IS NULL) AS null_count FROM yellow_tripdata
UNION ALL
SELECT 'yellow_tripdata' AS table_name, 'tpep_dropoff_datetime' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "tpep_dropoff_datetime" IS NULL) AS null_count FROM yellow_tripdata
UNION ALL
SELECT 'yellow_tripdata' AS table_name, 'passenger_count' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "passenger_count" IS NULL OR isnan("passenger_count")) AS null_count FROM yellow_tripdata
UNION ALL
SELECT 'yellow_tripdata' AS table_name, 'trip_distance' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "trip_distance" IS NULL OR isnan("trip_distance")) AS null_count FROM yellow_tripdata
UNION ALL
SELECT 'yellow_tripdata' AS table_name, 'RatecodeID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "RatecodeID" IS NULL OR isnan("RatecodeID")) AS null_count FROM yellow_tripdata
UNION ALL
SELECT 'yellow_tripdata' AS table_name, 'store_and_fwd_flag' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "store_and_fwd_flag" IS NULL) AS null_count FROM yellow_tripdata
UNION ALL
SELECT 'yellow_tripdata' AS table_name, 'PULocationID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "PULocationID" IS NULL) AS null_count FROM yellow_tripdata
UNION ALL
SELECT 'yellow_tripdata' AS table_name, 'DOLocationID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "DOLocationID" IS NULL) AS null_count FROM yellow_tripdata
UNION ALL
SELECT 'yellow_tripdata' AS table_name, 'payment_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "payment_type" IS NULL) AS null_count FROM yellow_tripdata
UNION ALL
SELECT 'yellow_tripdata' AS table_name, 'fare_amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "fare_amount" IS NULL OR isnan("fare_amount")) AS null_count FROM yellow_tripdata
UNION ALL
SELECT 'yellow_tripdata' AS table_name, 'extra' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "extra" IS NULL OR isnan("extra")) AS null_count FROM yellow_tripdata
UNION ALL
SELECT 'yellow_tripdata' AS table_name, 'mta_tax' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "mta_tax" IS NULL OR isnan("mta_tax")) AS null_count FROM yellow_tripdata
UNION ALL
SELECT 'yellow_tripdata' AS table_name, 'tip_amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "tip_amount" IS NULL OR isnan("tip_amount")) AS null_count FROM yellow_tripdata
UNION ALL
SELECT 'yellow_tripdata' AS table_name, 'tolls_amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "tolls_amount" IS NULL OR isnan("tolls_amount")) AS null_count FROM yellow_tripdata
UNION ALL
SELECT 'yellow_tripdata' AS table_name, 'improvement_surcharge' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "improvement_surcharge" IS NULL OR isnan("improvement_surcharge")) AS null_count FROM yellow_tripdata
UNION ALL
SELECT 'yellow_tripdata' AS table_name, 'total_amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "total_amount" IS NULL OR isnan("total_amount")) AS null_count FROM yellow_tripdata
UNION ALL
SELECT 'yellow_tripdata' AS table_name, 'congestion_surcharge' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "congestion_surcharge" IS NULL OR isnan("congestion_surcharge")) AS null_count FROM yellow_tripdata
UNION ALL
SELECT 'yellow_tripdata' AS table_name, 'Airport_fee' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "Airport_fee" IS NULL OR isnan("Airport_fee")) AS null_count FROM yellow_tripdata
UNION ALL
SELECT 'yellow_tripdata' AS table_name, 'source_file' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "source_file" IS NULL) AS null_count FROM yellow_tripdata
UNION ALL
SELECT 'green_tripdata' AS table_name, 'VendorID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "VendorID" IS NULL) AS null_count FROM green_tripdata
UNION ALL
SELECT 'green_tripdata' AS table_name, 'lpep_pickup_datetime' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "lpep_pickup_datetime" IS NULL) AS null_count FROM green_tripdata
UNION ALL
SELECT 'green_tripdata' AS table_name, 'lpep_dropoff_datetime' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "lpep_dropoff_datetime" IS NULL) AS null_count FROM green_tripdata
UNION ALL
SELECT 'green_tripdata' AS table_name, 'store_and_fwd_flag' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "store_and_fwd_flag" IS NULL) AS null_count FROM green_tripdata
UNION ALL
SELECT 'green_tripdata' AS table_name, 'RatecodeID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "RatecodeID" IS NULL OR isnan("RatecodeID")) AS null_count FROM green_tripdata
UNION ALL
SELECT 'green_tripdata' AS table_name, 'PULocationID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "PULocationID" IS NULL) AS null_count FROM green_tripdata
UNION ALL
SELECT 'green_tripdata' AS table_name, 'DOLocationID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "DOLocationID" IS NULL) AS null_count FROM green_tripdata
UNION ALL
SELECT 'green_tripdata' AS table_name, 'passenger_count' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "passenger_count" IS NULL OR isnan("passenger_count")) AS null_count FROM green_tripdata
UNION ALL
SELECT 'green_tripdata' AS table_name, 'trip_distance' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "trip_distance" IS NULL OR isnan("trip_distance")) AS null_count FROM green_tripdata
UNION ALL
SELECT 'green_tripdata' AS table_name, 'fare_amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "fare_amount" IS NULL OR isnan("fare_amount")) AS null_count FROM green_tripdata
UNION ALL
SELECT 'green_tripdata' AS table_name, 'extra' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "extra" IS NULL OR isnan("extra")) AS null_count FROM green_tripdata
UNION ALL
SELECT 'green_tripdata' AS table_name, 'mta_tax' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "mta_tax" IS NULL OR isnan("mta_tax")) AS null_count FROM green_tripdata
UNION ALL
SELECT 'green_tripdata' AS table_name, 'tip_amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "tip_amount" IS NULL OR isnan("tip_amount")) AS null_count FROM green_tripdata
UNION ALL
SELECT 'green_tripdata' AS table_name, 'tolls_amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "tolls_amount" IS NULL OR isnan("tolls_amount")) AS null_count FROM green_tripdata
UNION ALL
SELECT 'green_tripdata' AS table_name, 'ehail_fee' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "ehail_fee" IS NULL OR isnan("ehail_fee")) AS null_count FROM green_tripdata
UNION ALL
SELECT 'green_tripdata' AS table_name, 'improvement_surcharge' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "improvement_surcharge" IS NULL OR isnan("improvement_surcharge")) AS null_count FROM green_tripdata
UNION ALL
SELECT 'green_tripdata' AS table_name, 'total_amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "total_amount" IS NULL OR isnan("total_amount")) AS null_count FROM green_tripdata
UNION ALL
SELECT 'green_tripdata' AS table_name, 'payment_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "payment_type" IS NULL OR isnan("payment_type")) AS null_count FROM green_tripdata
UNION ALL
SELECT 'green_tripdata' AS table_name, 'trip_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "trip_type" IS NULL OR isnan("trip_type")) AS null_count FROM green_tripdata
UNION ALL
SELECT 'green_tripdata' AS table_name, 'congestion_surcharge' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "congestion_surcharge" IS NULL OR isnan("congestion_surcharge")) AS null_count FROM green_tripdata
UNION ALL
SELECT 'green_tripdata' AS table_name, 'source_file' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "source_file" IS NULL) AS null_count FROM green_tripdata
UNION ALL
SELECT 'fhv_tripdata' AS table_name, 'dispatching_base_num' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "dispatching_base_num" IS NULL) AS null_count FROM fhv_tripdata
UNION ALL
SELECT 'fhv_tripdata' AS table_name, 'pickup_datetime' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "pickup_datetime" IS NULL) AS null_count FROM fhv_tripdata
UNION ALL
SELECT 'fhv_tripdata' AS table_name, 'dropOff_datetime' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "dropOff_datetime" IS NULL) AS null_count FROM fhv_tripdata
UNION ALL
SELECT 'fhv_tripdata' AS table_name, 'PUlocationID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "PUlocationID" IS NULL OR isnan("PUlocationID")) AS null_count FROM fhv_tripdata
UNION ALL
SELECT 'fhv_tripdata' AS table_name, 'DOlocationID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "DOlocationID" IS NULL OR isnan("DOlocationID")) AS null_count FROM fhv_tripdata
UNION ALL
SELECT 'fhv_tripdata' AS table_name, 'SR_Flag' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "SR_Flag" IS NULL) AS null_count FROM fhv_tripdata
UNION ALL
SELECT 'fhv_tripdata' AS table_name, 'Affiliated_base_number' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "Affiliated_base_number" IS NULL) AS null_count FROM fhv_tripdata
UNION ALL
SELECT 'fhv_tripdata' AS table_name, 'source_file' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "source_file" IS NULL) AS null_count FROM fhv_tripdata
