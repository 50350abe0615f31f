-- Month-end balances revalued at the day's rate against their accumulated rouble value.
WITH acc AS (SELECT DISTINCT * FROM md_account_d),
rt AS (SELECT DISTINCT * FROM md_exchange_rate_d),
b AS (SELECT * FROM (__BALANCES__) WHERE on_date >= DATE '2018-01-01' AND on_date = last_day(on_date)),
v AS (
  SELECT b.on_date, b.account_rk, a.currency_rk,
         ROW_NUMBER() OVER (PARTITION BY b.on_date, b.account_rk ORDER BY a.data_actual_date DESC) AS rn
  FROM b JOIN acc a ON a.account_rk = b.account_rk AND a.data_actual_date <= b.on_date
   AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= b.on_date)),
r AS (
  SELECT v.on_date, v.account_rk, r.reduced_cource,
         ROW_NUMBER() OVER (PARTITION BY v.on_date, v.account_rk ORDER BY r.data_actual_date DESC) AS rn
  FROM v JOIN rt r ON r.currency_rk = v.currency_rk AND r.data_actual_date <= v.on_date
   AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= v.on_date)
  WHERE v.rn = 1),
x AS (
  SELECT b.on_date, b.account_rk, b.balance_out, b.balance_out_rub,
         CAST(b.balance_out * COALESCE(r.reduced_cource, 1) AS DECIMAL(30,10)) AS revalued_rub
  FROM b LEFT JOIN r ON r.on_date = b.on_date AND r.account_rk = b.account_rk AND r.rn = 1)
SELECT on_date, account_rk, balance_out, balance_out_rub, revalued_rub,
       CAST(revalued_rub - balance_out_rub AS DECIMAL(30,10)) AS difference
FROM x WHERE revalued_rub - balance_out_rub <> 0
