-- Seed day 2017-12-31 of the balance mart: stored balances with their rouble value.
WITH rt AS (SELECT DISTINCT * FROM md_exchange_rate_d),
s AS (SELECT DISTINCT * FROM ft_balance_f WHERE on_date = DATE '2017-12-31'),
r AS (
  SELECT s.account_rk, r.reduced_cource,
         ROW_NUMBER() OVER (PARTITION BY s.account_rk ORDER BY r.data_actual_date DESC) AS rn
  FROM s JOIN rt r ON r.currency_rk = s.currency_rk AND r.data_actual_date <= s.on_date
   AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= s.on_date))
SELECT s.on_date, s.account_rk, s.balance_out,
       CAST(s.balance_out * COALESCE(r.reduced_cource, 1) AS DECIMAL(30,10)) AS balance_out_rub
FROM s LEFT JOIN r ON r.account_rk = s.account_rk AND r.rn = 1
