SELECT node.unique_id AS unique_id, count(*) AS runs,
       count(*) FILTER (WHERE status = 'pass') AS passes,
       count(*) FILTER (WHERE status = 'warn') AS warns,
       count(*) FILTER (WHERE status IN ('fail', 'error')) AS failures,
       CAST(count(*) FILTER (WHERE status IN ('fail', 'error')) AS DOUBLE) / count(*) AS failure_rate
FROM run_results WHERE node.resource_type = 'test' GROUP BY 1
