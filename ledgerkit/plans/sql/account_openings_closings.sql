-- Accounts opened and closed per month of 2018.
WITH v AS (SELECT DISTINCT * FROM md_account_d),
per AS (SELECT account_rk, MIN(data_actual_date) AS opened,
               CASE WHEN COUNT(*) = COUNT(data_actual_end_date) AND MAX(data_actual_end_date) < DATE '2050-12-31'
                    THEN MAX(data_actual_end_date) END AS closed
        FROM v GROUP BY account_rk),
months AS (SELECT CAST(m AS DATE) AS month_start FROM range(DATE '2018-01-01', DATE '2019-01-01', INTERVAL 1 MONTH) t(m))
SELECT m.month_start,
       (SELECT COUNT(*) FROM per WHERE date_trunc('month', opened) = m.month_start) AS opened_accounts,
       (SELECT COUNT(*) FROM per WHERE date_trunc('month', closed) = m.month_start) AS closed_accounts
FROM months m
