-- Month-end balances whose account stands elsewhere in the next month's Form 101.
WITH pop AS (
  SELECT month_start, account_rk, substr(regexp_replace(account_number, '^\s+|\s+$', '', 'g'), 1, 5) AS ledger_account,
         char_type AS characteristic, COALESCE(regexp_replace(currency_code, '^\s+|\s+$', '', 'g') IN ('810', '643'), false) AS is_rub
  FROM (__VALID_MONTH__)),
bal AS (
  SELECT CAST(on_date + INTERVAL 1 DAY AS DATE) AS month_start, account_rk, balance_out_rub FROM (__BALANCES__)
  WHERE on_date = last_day(on_date) AND on_date BETWEEN DATE '2018-01-31' AND DATE '2018-11-30' AND balance_out_rub <> 0)
SELECT b.month_start, b.account_rk, f.ledger_account AS from_ledger_account, f.characteristic AS from_characteristic,
       f.is_rub AS from_is_rub, t.ledger_account AS to_ledger_account, t.characteristic AS to_characteristic,
       t.is_rub AS to_is_rub, b.balance_out_rub
FROM bal b
LEFT JOIN pop f ON f.account_rk = b.account_rk AND f.month_start = b.month_start - INTERVAL 1 MONTH
LEFT JOIN pop t ON t.account_rk = b.account_rk AND t.month_start = b.month_start
WHERE f.ledger_account IS DISTINCT FROM t.ledger_account OR f.characteristic IS DISTINCT FROM t.characteristic
   OR f.is_rub IS DISTINCT FROM t.is_rub
