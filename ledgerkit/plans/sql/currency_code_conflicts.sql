-- Currency ids whose versions carry more than one (stripped, zero-padded) code.
WITH v AS (SELECT DISTINCT account_rk, data_actual_date, currency_rk,
                  regexp_replace(currency_code, '^\s+|\s+$', '', 'g') AS c
           FROM (SELECT DISTINCT * FROM md_account_d) WHERE currency_code IS NOT NULL),
w AS (SELECT account_rk, data_actual_date, currency_rk,
             CASE WHEN length(c) < 3 THEN lpad(c, 3, '0') ELSE c END AS code FROM v),
per AS (SELECT currency_rk, code AS currency_code, COUNT(DISTINCT (account_rk, data_actual_date)) AS versions
        FROM w GROUP BY 1, 2)
SELECT * FROM per WHERE currency_rk IN (SELECT currency_rk FROM per GROUP BY 1 HAVING COUNT(*) >= 2)
