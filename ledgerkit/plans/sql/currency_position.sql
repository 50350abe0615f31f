-- Daily totals of closing balances per currency (seed rows take the stored row's currency).
WITH acc AS (SELECT DISTINCT * FROM md_account_d),
b AS (__BALANCES__),
seedc AS (SELECT DISTINCT on_date, account_rk, currency_rk FROM ft_balance_f WHERE on_date = DATE '2017-12-31'),
v AS (
  SELECT b.on_date, b.account_rk, a.currency_rk,
         ROW_NUMBER() OVER (PARTITION BY b.on_date, b.account_rk ORDER BY a.data_actual_date DESC) AS rn
  FROM b JOIN acc a ON a.account_rk = b.account_rk AND a.data_actual_date <= b.on_date
   AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= b.on_date)
  WHERE b.on_date > DATE '2017-12-31'),
rows AS (
  SELECT b.on_date, CASE WHEN b.on_date = DATE '2017-12-31' THEN s.currency_rk ELSE v.currency_rk END AS currency_rk,
         b.balance_out, b.balance_out_rub
  FROM b LEFT JOIN v ON v.on_date = b.on_date AND v.account_rk = b.account_rk AND v.rn = 1
  LEFT JOIN seedc s ON s.on_date = b.on_date AND s.account_rk = b.account_rk)
SELECT on_date, currency_rk, COUNT(*) AS accounts, CAST(COALESCE(SUM(balance_out), 0) AS DECIMAL(20,2)) AS balance_out,
       CAST(COALESCE(SUM(balance_out_rub), 0) AS DECIMAL(30,10)) AS balance_out_rub
FROM rows GROUP BY 1, 2
