SELECT node.unique_id AS unique_id, CAST(completed_at AS DATE) AS run_date, count(*) AS runs,
       avg(execution_time) AS avg_seconds
FROM run_results WHERE execution_time IS NOT NULL GROUP BY 1, 2
