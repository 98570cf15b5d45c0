SELECT 'not_null' AS test_name, 'result_id' AS column_name, count(*) FILTER (WHERE result_id IS NULL) AS failures,
       CASE WHEN count(*) FILTER (WHERE result_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM run_log
UNION ALL
SELECT 'unique', 'result_id', count(*), CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END
FROM (SELECT result_id FROM run_log WHERE result_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
