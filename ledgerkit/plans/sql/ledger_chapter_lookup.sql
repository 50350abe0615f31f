-- Chapter and name of each ledger account in use, per month of 2018.
WITH used AS (SELECT DISTINCT month_start,
                     substr(regexp_replace(account_number, '^\s+|\s+$', '', 'g'), 1, 5) AS ledger_account
              FROM (__VALID_MONTH__)),
months AS (
  SELECT CAST(m AS DATE) AS ms, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS me
  FROM range(DATE '2018-01-01', DATE '2019-01-01', INTERVAL 1 MONTH) t(m)),
ch AS (
  SELECT m.ms, l.ledger_account, l.chapter, l.ledger_account_name,
         ROW_NUMBER() OVER (PARTITION BY m.ms, l.ledger_account ORDER BY l.start_date DESC) AS rn
  FROM months m JOIN (SELECT DISTINCT * FROM md_ledger_account_s) l ON l.start_date <= m.me
   AND (l.end_date IS NULL OR l.end_date >= m.ms))
SELECT u.month_start, u.ledger_account, c.chapter, c.ledger_account_name
FROM used u LEFT JOIN ch c ON c.ms = u.month_start AND c.ledger_account = u.ledger_account AND c.rn = 1
