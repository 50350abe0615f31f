-- Runs per step by status, with durations of ended runs.
SELECT dag_id, COUNT(*) AS runs, COUNT(*) FILTER (WHERE status = 'Success') AS success_runs,
       COUNT(*) FILTER (WHERE status = 'Error') AS error_runs,
       COUNT(*) FILTER (WHERE status = 'Running') AS running_runs, COUNT(end_ts) AS ended_runs,
       AVG(epoch(end_ts) - epoch(start_ts)) AS avg_seconds, MAX(epoch(end_ts) - epoch(start_ts)) AS max_seconds
FROM etl_log GROUP BY dag_id
