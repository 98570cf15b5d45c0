WITH per_node AS (
    SELECT node.unique_id AS unique_id, count(*) AS runs, median(execution_time) AS median_seconds,
           max(execution_time) AS max_seconds
    FROM run_results WHERE execution_time IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY median_seconds DESC, unique_id) AS INTEGER) AS rank,
       unique_id, runs, median_seconds, max_seconds
FROM per_node ORDER BY median_seconds DESC, unique_id LIMIT 10
