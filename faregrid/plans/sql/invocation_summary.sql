SELECT invocation_id, min(completed_at) AS first_completed_at, max(completed_at) AS last_completed_at,
       count(*) AS results, count(DISTINCT node.unique_id) AS nodes,
       count(*) FILTER (WHERE status IN ('error', 'fail')) AS failures,
       count(*) FILTER (WHERE status = 'warn') AS warnings,
       sum(coalesce(execution_time, 0)) AS total_execution_seconds,
       CAST(coalesce(sum(adapter_response.rows_affected), 0) AS BIGINT) AS rows_affected_total
FROM run_results GROUP BY invocation_id
