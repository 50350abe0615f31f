-- Each distinct version's ledger account, first-order ledger, side and rouble class.
WITH v AS (SELECT DISTINCT * FROM md_account_d),
n AS (SELECT *, regexp_replace(account_number, '^\s+|\s+$', '', 'g') AS num FROM v)
SELECT account_rk, data_actual_date, substr(num, 1, 5) AS ledger_account, substr(num, 1, 3) AS ledger1_account,
       char_type AS side,
       COALESCE(regexp_replace(currency_code, '^\s+|\s+$', '', 'g') IN ('810', '643'), false) AS is_rub
FROM n
