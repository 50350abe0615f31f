-- Accounts whose closing balance went below zero in 2018.
WITH b AS (__BALANCES__),
y AS (SELECT * FROM b WHERE on_date >= DATE '2018-01-01')
SELECT account_rk, MIN(CASE WHEN balance_out < 0 THEN on_date END) AS first_negative,
       COUNT(CASE WHEN balance_out < 0 THEN 1 END) AS negative_days,
       MIN(balance_out) AS min_balance, MIN(balance_out_rub) AS min_balance_rub
FROM y GROUP BY account_rk HAVING COUNT(CASE WHEN balance_out < 0 THEN 1 END) > 0
