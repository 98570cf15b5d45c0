SELECT 'YELLOW' AS taxi_type, source_file, sum(c) AS total_rows, count(*) AS distinct_rows, sum(c) - count(*) AS extra_copies
FROM (SELECT *, count(*) AS c FROM yellow_tripdata GROUP BY ALL) GROUP BY source_file
UNION ALL
SELECT 'GREEN', source_file, sum(c), count(*), sum(c) - count(*)
FROM (SELECT *, count(*) AS c FROM green_tripdata GROUP BY ALL) GROUP BY source_file
UNION ALL
SELECT 'FHV', source_file, sum(c), count(*), sum(c) - count(*)
FROM (SELECT *, count(*) AS c FROM fhv_tripdata GROUP BY ALL) GROUP BY source_file
