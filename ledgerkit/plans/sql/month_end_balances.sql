-- Every account's closing balance on each month end of 2018, with ledger and side.
WITH acc AS (SELECT DISTINCT * FROM md_account_d),
b AS (SELECT * FROM (__BALANCES__) WHERE on_date >= DATE '2018-01-01' AND on_date = last_day(on_date)),
v AS (
  SELECT b.on_date, b.account_rk, a.account_number, a.char_type,
         ROW_NUMBER() OVER (PARTITION BY b.on_date, b.account_rk ORDER BY a.data_actual_date DESC) AS rn
  FROM b JOIN acc a ON a.account_rk = b.account_rk AND a.data_actual_date <= b.on_date
   AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= b.on_date))
SELECT b.on_date, b.account_rk, substr(regexp_replace(v.account_number, '^\s+|\s+$', '', 'g'), 1, 5) AS ledger_account,
       v.char_type AS characteristic, b.balance_out, b.balance_out_rub
FROM b LEFT JOIN v ON v.on_date = b.on_date AND v.account_rk = b.account_rk AND v.rn = 1
