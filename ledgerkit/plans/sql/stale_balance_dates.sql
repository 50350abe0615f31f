-- Balance days to recompute; one stale day makes all later days stale.
WITH ok AS (
  SELECT dag_id, start_ts,
         TRY_CAST(NULLIF(regexp_extract(message, 'Расчет за дату (\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS d
  FROM etl_log WHERE status = 'Success'),
tb AS (SELECT d, MAX(start_ts) AS t FROM ok WHERE dag_id = 'fill_account_balance_f' AND d IS NOT NULL GROUP BY d),
tt AS (SELECT d, MAX(start_ts) AS t FROM ok WHERE dag_id = 'fill_account_turnover_f' AND d IS NOT NULL GROUP BY d),
days AS (SELECT CAST(x AS DATE) AS d FROM range(DATE '2017-12-31', DATE '2019-01-01', INTERVAL 1 DAY) t(x)),
flags AS (
  SELECT days.d,
         CASE WHEN b.t IS NULL THEN false
              WHEN days.d = DATE '2017-12-31' THEN true
              ELSE COALESCE(t.t < b.t AND p.t < b.t, false) END AS ok
  FROM days LEFT JOIN tb b ON b.d = days.d LEFT JOIN tt t ON t.d = days.d
  LEFT JOIN tb p ON p.d = days.d - INTERVAL 1 DAY),
first_bad AS (SELECT MIN(d) AS f FROM flags WHERE NOT ok)
SELECT flags.d AS calc_date, first_bad.f AS first_stale FROM flags, first_bad
WHERE first_bad.f IS NOT NULL AND flags.d >= first_bad.f
