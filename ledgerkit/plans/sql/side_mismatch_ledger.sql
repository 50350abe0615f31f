-- Versions of 2018 whose side differs from their ledger account's characteristic.
WITH v AS (SELECT DISTINCT account_rk, data_actual_date, account_number, char_type FROM md_account_d
           WHERE data_actual_date <= DATE '2018-12-31'
             AND (data_actual_end_date IS NULL OR data_actual_end_date >= DATE '2018-01-01')),
l AS (SELECT ledger_account, characteristic,
             ROW_NUMBER() OVER (PARTITION BY ledger_account ORDER BY start_date DESC) AS rn
      FROM (SELECT DISTINCT * FROM md_ledger_account_s)
      WHERE start_date <= DATE '2018-12-31' AND (end_date IS NULL OR end_date >= DATE '2018-01-01'))
SELECT v.account_rk, v.data_actual_date, l.ledger_account, v.char_type, l.characteristic
FROM v JOIN l ON l.ledger_account = substr(regexp_replace(v.account_number, '^\s+|\s+$', '', 'g'), 1, 5) AND l.rn = 1
WHERE v.char_type IS DISTINCT FROM l.characteristic
