-- Per month, ledger account, side and currency: opening, turnover and closing in account currency.
WITH places AS (
  SELECT month_start, account_rk, substr(regexp_replace(account_number, '^\s+|\s+$', '', 'g'), 1, 5) AS ledger_account,
         char_type AS characteristic, currency_rk
  FROM (__VALID_MONTH__)),
bal AS (SELECT * FROM (__BALANCES__) WHERE on_date = last_day(on_date)),
turn AS (
  SELECT account_rk, CAST(date_trunc('month', on_date) AS DATE) AS m, SUM(debet_amount) AS d, SUM(credit_amount) AS c
  FROM (__TURNOVER__) GROUP BY ALL),
sums AS (
  SELECT p.month_start, p.ledger_account, p.characteristic, p.currency_rk, COUNT(*) AS accounts,
         CAST(COALESCE(SUM(o.balance_out), 0) AS DECIMAL(30,2)) AS opening, CAST(COALESCE(SUM(t.d), 0) AS DECIMAL(30,2)) AS turn_deb,
         CAST(COALESCE(SUM(t.c), 0) AS DECIMAL(30,2)) AS turn_cre, CAST(COALESCE(SUM(e.balance_out), 0) AS DECIMAL(30,2)) AS closing
  FROM places p
  LEFT JOIN bal o ON o.account_rk = p.account_rk AND o.on_date = p.month_start - INTERVAL 1 DAY
  LEFT JOIN bal e ON e.account_rk = p.account_rk AND e.on_date = last_day(p.month_start)
  LEFT JOIN turn t ON t.account_rk = p.account_rk AND t.m = p.month_start
  GROUP BY ALL),
single AS (
  SELECT month_start, ledger_account, COUNT(DISTINCT COALESCE(CAST(currency_rk AS VARCHAR), 'none')) = 1 AS one FROM sums GROUP BY ALL)
SELECT s.*, CASE characteristic WHEN 'А' THEN closing - opening - turn_deb + turn_cre
                                WHEN 'П' THEN closing - opening + turn_deb - turn_cre END AS difference, g.one AS single_currency
FROM sums s JOIN single g ON g.month_start = s.month_start AND g.ledger_account IS NOT DISTINCT FROM s.ledger_account
