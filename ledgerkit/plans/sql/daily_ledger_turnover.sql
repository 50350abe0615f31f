-- Daily rouble turnover per ledger account of the account's version that day.
WITH acc AS (SELECT DISTINCT * FROM md_account_d),
t AS (__TURNOVER__),
v AS (
  SELECT t.on_date, t.account_rk, a.account_number,
         ROW_NUMBER() OVER (PARTITION BY t.on_date, t.account_rk ORDER BY a.data_actual_date DESC) AS rn
  FROM t JOIN acc a ON a.account_rk = t.account_rk AND a.data_actual_date <= t.on_date
   AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= t.on_date))
SELECT t.on_date, substr(regexp_replace(v.account_number, '^\s+|\s+$', '', 'g'), 1, 5) AS ledger_account,
       COUNT(*) AS accounts, CAST(SUM(t.debet_amount_rub) AS DECIMAL(30,10)) AS debet_amount_rub,
       CAST(SUM(t.credit_amount_rub) AS DECIMAL(30,10)) AS credit_amount_rub
FROM t LEFT JOIN v ON v.on_date = t.on_date AND v.account_rk = t.account_rk AND v.rn = 1
GROUP BY 1, 2
