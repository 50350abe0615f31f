-- Average daily rouble balance of each month per ledger account and side of the month's population.
WITH pop AS (
  SELECT month_start, account_rk, substr(regexp_replace(account_number, '^\s+|\s+$', '', 'g'), 1, 5) AS ledger_account,
         char_type AS characteristic, COALESCE(regexp_replace(currency_code, '^\s+|\s+$', '', 'g') IN ('810', '643'), false) AS is_rub
  FROM (__VALID_MONTH__)),
sums AS (
  SELECT account_rk, CAST(date_trunc('month', on_date) AS DATE) AS m, SUM(balance_out_rub) AS balance_days
  FROM (__BALANCES__) GROUP BY ALL)
SELECT p.month_start, p.ledger_account, p.characteristic,
       COALESCE(CAST(SUM(CASE WHEN p.is_rub THEN s.balance_days END) AS DOUBLE) / day(last_day(p.month_start)), 0) AS average_rub,
       COALESCE(CAST(SUM(CASE WHEN NOT p.is_rub THEN s.balance_days END) AS DOUBLE) / day(last_day(p.month_start)), 0) AS average_val,
       COALESCE(CAST(SUM(s.balance_days) AS DOUBLE) / day(last_day(p.month_start)), 0) AS average_total
FROM pop p LEFT JOIN sums s ON s.account_rk = p.account_rk AND s.m = p.month_start
GROUP BY p.month_start, p.ledger_account, p.characteristic
