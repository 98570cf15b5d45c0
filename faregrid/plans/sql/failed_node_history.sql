WITH latest AS (
    SELECT node.unique_id AS unique_id, status,
           row_number() OVER (PARTITION BY node.unique_id ORDER BY completed_at DESC, status DESC) AS r
    FROM run_results
)
SELECT r.node.unique_id AS unique_id, count(*) AS failures, max(r.completed_at) AS last_failure_at,
       any_value(l.status) AS last_status
FROM run_results r JOIN latest l ON l.unique_id = r.node.unique_id AND l.r = 1
WHERE r.status IN ('error', 'fail')
GROUP BY 1
