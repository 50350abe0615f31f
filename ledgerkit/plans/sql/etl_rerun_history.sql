-- Per procedure and named day: runs, first and last start, status of the last run.
WITH r AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(message, 'Расчет за дату (\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS calc_date
  FROM etl_log),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY dag_id, calc_date ORDER BY start_ts DESC, id DESC) AS rn
      FROM r WHERE calc_date IS NOT NULL)
SELECT dag_id, calc_date, COUNT(*) AS runs, MIN(start_ts) AS first_start, MAX(start_ts) AS last_start,
       MAX(CASE WHEN rn = 1 THEN status END) AS last_status
FROM k GROUP BY dag_id, calc_date
