WITH t AS (
    SELECT 'unique' AS test_name, 'LocationID' AS column_name,
           (SELECT count(*) FROM (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'not_null', 'LocationID', count(*) FILTER (WHERE LocationID IS NULL) FROM taxi_zones
    UNION ALL SELECT 'not_null', 'Borough', count(*) FILTER (WHERE Borough IS NULL) FROM taxi_zones
    UNION ALL SELECT 'not_null', 'Zone', count(*) FILTER (WHERE Zone IS NULL) FROM taxi_zones
    UNION ALL SELECT 'not_null', 'service_zone', count(*) FILTER (WHERE service_zone IS NULL) FROM taxi_zones
)
SELECT test_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM t
