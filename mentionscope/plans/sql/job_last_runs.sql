SELECT pipeline, max(check_time) AT TIME ZONE 'UTC' AS last_run, count(*) AS n_runs,
       CAST(sum(rows_added) AS BIGINT) AS total_added
FROM run_log WHERE check_time IS NOT NULL GROUP BY pipeline
