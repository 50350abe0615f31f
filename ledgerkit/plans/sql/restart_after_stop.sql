-- Days of each daily mart procedure's range that no successful run covers.
WITH ranges AS (
  SELECT 'fill_account_turnover_f' AS dag_id, DATE '2018-01-01' AS f, DATE '2018-12-31' AS l
  UNION ALL SELECT 'fill_account_balance_f', DATE '2017-12-31', DATE '2018-12-31'),
days AS (
  SELECT r.dag_id, CAST(d AS DATE) AS calc_date
  FROM ranges r, LATERAL (SELECT unnest(range(r.f, r.l + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d)),
done AS (
  SELECT DISTINCT dag_id, TRY_CAST(regexp_extract(message, 'Расчет за дату (\d{4}-\d{2}-\d{2})', 1) AS DATE) AS calc_date
  FROM etl_log WHERE status = 'Success')
SELECT d.dag_id, d.calc_date FROM days d
WHERE NOT EXISTS (SELECT 1 FROM done x WHERE x.dag_id = d.dag_id AND x.calc_date = d.calc_date)
