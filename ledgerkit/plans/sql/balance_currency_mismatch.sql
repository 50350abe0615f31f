-- Stored balances whose currency differs from that of the version valid the next day.
WITH b AS (SELECT DISTINCT * FROM ft_balance_f),
v AS (
  SELECT b.on_date, b.account_rk, b.currency_rk AS balance_currency_rk, a.currency_rk AS account_currency_rk,
         ROW_NUMBER() OVER (PARTITION BY b.on_date, b.account_rk ORDER BY a.data_actual_date DESC) AS rn
  FROM b JOIN (SELECT DISTINCT * FROM md_account_d) a ON a.account_rk = b.account_rk
   AND a.data_actual_date <= b.on_date + INTERVAL 1 DAY
   AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= b.on_date + INTERVAL 1 DAY))
SELECT on_date, account_rk, balance_currency_rk, account_currency_rk FROM v
WHERE rn = 1 AND balance_currency_rk IS DISTINCT FROM account_currency_rk
