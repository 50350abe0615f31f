-- Accounts valid on every day of a month of 2018 that no posting of the month names.
WITH acc AS (SELECT DISTINCT account_rk, data_actual_date AS s, data_actual_end_date AS e FROM md_account_d),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2018-01-01', DATE '2019-01-01', INTERVAL 1 DAY) t(d)),
valid AS (
  SELECT DISTINCT a.account_rk, d.day FROM acc a JOIN days d ON a.s <= d.day AND (a.e IS NULL OR a.e >= d.day)),
full_month AS (
  SELECT account_rk, date_trunc('month', day)::DATE AS month_start FROM valid
  GROUP BY 1, 2 HAVING COUNT(*) = day(last_day(MIN(day)))),
named AS (
  SELECT DISTINCT date_trunc('month', oper_date)::DATE AS month_start, account_rk FROM (
    SELECT oper_date, credit_account_rk AS account_rk FROM ft_posting_f
    UNION ALL SELECT oper_date, debet_account_rk FROM ft_posting_f) x
  WHERE account_rk IS NOT NULL AND oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31')
SELECT f.month_start, f.account_rk FROM full_month f
WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.month_start = f.month_start AND n.account_rk = f.account_rk)
