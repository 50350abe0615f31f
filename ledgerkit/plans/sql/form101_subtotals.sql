-- Form 101 of every month of 2018 summed by chapter, section and first-order ledger account.
WITH led AS (SELECT DISTINCT * FROM md_ledger_account_s),
rep AS (SELECT * FROM (__FORM101__)),
pick AS (
  SELECT r.from_date, l.ledger_account, l.section_number,
         ROW_NUMBER() OVER (PARTITION BY r.from_date, l.ledger_account ORDER BY l.start_date DESC) AS rn
  FROM (SELECT DISTINCT from_date, to_date FROM rep) r
  JOIN led l ON l.start_date <= r.to_date AND (l.end_date IS NULL OR l.end_date >= r.from_date)),
placed AS (
  SELECT r.*, p.section_number, substr(r.ledger_account, 1, 3) AS ledger1_account
  FROM rep r LEFT JOIN pick p ON p.from_date = r.from_date AND p.ledger_account = r.ledger_account AND p.rn = 1),
levels AS (
  SELECT 'chapter' AS level, NULL::INT AS sec, NULL::VARCHAR AS l1, * FROM placed
  UNION ALL SELECT 'section', section_number, NULL, * FROM placed
  UNION ALL SELECT 'ledger1', section_number, ledger1_account, * FROM placed)
SELECT from_date, level, chapter, sec AS section_number, l1 AS ledger1_account, characteristic,
       COUNT(DISTINCT ledger_account) AS ledger_accounts,
       SUM(balance_in_rub) AS balance_in_rub, SUM(balance_in_val) AS balance_in_val, SUM(balance_in_total) AS balance_in_total,
       SUM(turn_deb_rub) AS turn_deb_rub, SUM(turn_deb_val) AS turn_deb_val, SUM(turn_deb_total) AS turn_deb_total,
       SUM(turn_cre_rub) AS turn_cre_rub, SUM(turn_cre_val) AS turn_cre_val, SUM(turn_cre_total) AS turn_cre_total,
       SUM(balance_out_rub) AS balance_out_rub, SUM(balance_out_val) AS balance_out_val, SUM(balance_out_total) AS balance_out_total
FROM levels GROUP BY ALL
