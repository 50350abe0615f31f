-- Rouble debit and credit turnover per month of 2018, ledger account and side.
WITH pop AS (
  SELECT month_start, account_rk,
         substr(regexp_replace(account_number, '^\s+|\s+$', '', 'g'), 1, 5) AS ledger_account,
         char_type AS characteristic,
         COALESCE(regexp_replace(currency_code, '^\s+|\s+$', '', 'g') IN ('810', '643'), false) AS is_rub
  FROM (__VALID_MONTH__)),
t AS (__TURNOVER__),
f AS (
  SELECT p.*, (SELECT SUM(debet_amount_rub) FROM t WHERE t.account_rk = p.account_rk
                AND date_trunc('month', t.on_date) = p.month_start) AS d,
              (SELECT SUM(credit_amount_rub) FROM t WHERE t.account_rk = p.account_rk
                AND date_trunc('month', t.on_date) = p.month_start) AS c
  FROM pop p)
SELECT month_start, ledger_account, characteristic,
       CAST(COALESCE(SUM(CASE WHEN is_rub THEN d END), 0) AS DECIMAL(30,10)) AS turn_deb_rub,
       CAST(COALESCE(SUM(CASE WHEN NOT is_rub THEN d END), 0) AS DECIMAL(30,10)) AS turn_deb_val,
       CAST(COALESCE(SUM(d), 0) AS DECIMAL(30,10)) AS turn_deb_total,
       CAST(COALESCE(SUM(CASE WHEN is_rub THEN c END), 0) AS DECIMAL(30,10)) AS turn_cre_rub,
       CAST(COALESCE(SUM(CASE WHEN NOT is_rub THEN c END), 0) AS DECIMAL(30,10)) AS turn_cre_val,
       CAST(COALESCE(SUM(c), 0) AS DECIMAL(30,10)) AS turn_cre_total
FROM f GROUP BY 1, 2, 3
