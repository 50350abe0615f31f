-- Ledger accounts used in 2018 that no directory row of 2018 knows.
WITH v AS (SELECT DISTINCT * FROM md_account_d
           WHERE data_actual_date <= DATE '2018-12-31'
             AND (data_actual_end_date IS NULL OR data_actual_end_date >= DATE '2018-01-01')),
u AS (SELECT account_rk, substr(regexp_replace(account_number, '^\s+|\s+$', '', 'g'), 1, 5) AS ledger_account FROM v)
SELECT ledger_account, COUNT(DISTINCT account_rk) AS accounts FROM u
WHERE NOT EXISTS (SELECT 1 FROM md_ledger_account_s l WHERE l.ledger_account = u.ledger_account
                  AND l.start_date <= DATE '2018-12-31' AND (l.end_date IS NULL OR l.end_date >= DATE '2018-01-01'))
GROUP BY ledger_account
