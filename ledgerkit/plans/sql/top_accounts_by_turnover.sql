-- The ten accounts with the largest rouble turnover per month of 2018 (ties: smaller id).
WITH t AS (__TURNOVER__),
per AS (
  SELECT date_trunc('month', on_date)::DATE AS month_start, account_rk,
         CAST(SUM(debet_amount_rub + credit_amount_rub) AS DECIMAL(30,10)) AS turnover_rub
  FROM t GROUP BY 1, 2),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY month_start ORDER BY turnover_rub DESC, account_rk) AS rnk FROM per)
SELECT month_start, CAST(rnk AS INTEGER) AS rank, account_rk, turnover_rub FROM ranked WHERE rnk <= 10
