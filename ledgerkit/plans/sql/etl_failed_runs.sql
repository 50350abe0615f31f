-- Failed or unfinished runs with the day they computed, when named.
SELECT id, dag_id, start_ts, status,
       TRY_CAST(NULLIF(regexp_extract(message, 'Расчет за дату (\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS calc_date,
       substr(message, 1, 200) AS message_head
FROM etl_log WHERE status = 'Error' OR end_ts IS NULL
