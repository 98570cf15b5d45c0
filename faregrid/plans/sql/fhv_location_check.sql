SELECT 'not_null' AS test_name, 'PULOCATIONID' AS column_name,
       count(*) FILTER (WHERE PUlocationID IS NULL OR isnan(PUlocationID)) AS failures,
       CASE WHEN count(*) FILTER (WHERE PUlocationID IS NULL OR isnan(PUlocationID)) > 0 THEN 'warn' ELSE 'pass' END AS status
FROM fhv_tripdata
