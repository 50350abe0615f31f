-- The daily turnover mart rolled up per account and month.
WITH t AS (__TURNOVER__)
SELECT date_trunc('month', on_date)::DATE AS month_start, account_rk,
       CAST(SUM(credit_amount) AS DECIMAL(20,2)) AS credit_amount,
       CAST(SUM(credit_amount_rub) AS DECIMAL(30,10)) AS credit_amount_rub,
       CAST(SUM(debet_amount) AS DECIMAL(20,2)) AS debet_amount,
       CAST(SUM(debet_amount_rub) AS DECIMAL(30,10)) AS debet_amount_rub
FROM t GROUP BY 1, 2
