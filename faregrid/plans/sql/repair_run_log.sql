WITH latest AS (
    SELECT * FROM run_log
    QUALIFY rank() OVER (PARTITION BY result_id ORDER BY generated_at DESC NULLS LAST) = 1
)
SELECT result_id, max(invocation_id) AS invocation_id, max(unique_id) AS unique_id,
    max(nullif(database_name, 'None')) AS database_name, max(nullif(schema_name, 'None')) AS schema_name,
    max(nullif(name, 'None')) AS name, max(nullif(resource_type, 'None')) AS resource_type,
    max(nullif(status, 'None')) AS status, max(execution_time) AS execution_time, max(rows_affected) AS rows_affected
FROM latest GROUP BY result_id
