-- Rouble balances on 2018-06-30 per ledger account and side of the versions valid that day.
WITH s AS (__SNAPSHOT__),
b AS (SELECT * FROM (__BALANCES__) WHERE on_date = DATE '2018-06-30'),
x AS (
  SELECT substr(regexp_replace(s.account_number, '^\s+|\s+$', '', 'g'), 1, 5) AS ledger_account,
         s.char_type AS characteristic,
         COALESCE(regexp_replace(s.currency_code, '^\s+|\s+$', '', 'g') IN ('810', '643'), false) AS is_rub,
         b.balance_out_rub AS r
  FROM s LEFT JOIN b ON b.account_rk = s.account_rk)
SELECT ledger_account, characteristic,
       CAST(COALESCE(SUM(CASE WHEN is_rub THEN r END), 0) AS DECIMAL(30,10)) AS balance_rub,
       CAST(COALESCE(SUM(CASE WHEN NOT is_rub THEN r END), 0) AS DECIMAL(30,10)) AS balance_val,
       CAST(COALESCE(SUM(r), 0) AS DECIMAL(30,10)) AS balance_total
FROM x GROUP BY 1, 2
