WITH raw AS (
    SELECT 'YELLOW' AS taxi_type, source_file, tpep_pickup_datetime AS pickup FROM yellow_tripdata
    UNION ALL SELECT 'GREEN', source_file, lpep_pickup_datetime FROM green_tripdata
    UNION ALL SELECT 'FHV', source_file, pickup_datetime FROM fhv_tripdata
),
m AS (
    SELECT taxi_type, source_file, strftime(CAST(pickup AS DATE), '%Y-%m') AS pm,
           substr(string_split(source_file, '_')[-1], 1, 7) AS fm
    FROM raw
)
SELECT taxi_type, source_file, count(*) AS total_rows, count(*) FILTER (WHERE pm < fm) AS earlier_rows,
       count(*) FILTER (WHERE pm > fm) AS later_rows
FROM m GROUP BY 1, 2
