-- One clean sequence of periods per account: the latest valid version of each day, equal neighbours joined.
WITH v AS (
  SELECT DISTINCT account_rk, data_actual_date AS s, data_actual_end_date AS e, currency_rk,
         regexp_replace(account_number, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS account_number,
         regexp_replace(char_type, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS char_type,
         regexp_replace(currency_code, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS code
  FROM md_account_d WHERE data_actual_end_date IS NULL OR data_actual_end_date >= data_actual_date),
edges AS (SELECT account_rk, s AS b FROM v UNION SELECT account_rk, CAST(e + INTERVAL 1 DAY AS DATE) FROM v WHERE e IS NOT NULL),
parts AS (SELECT account_rk, b, LEAD(b) OVER (PARTITION BY account_rk ORDER BY b) AS nxt FROM edges),
won AS (
  SELECT p.account_rk, p.b, CAST(p.nxt - INTERVAL 1 DAY AS DATE) AS until, v.account_number, v.char_type, v.currency_rk,
         CASE WHEN regexp_full_match(v.code, '[0-9]{1,2}') THEN lpad(v.code, 3, '0') ELSE v.code END AS currency_code
  FROM parts p JOIN v ON v.account_rk = p.account_rk AND v.s <= p.b AND (v.e IS NULL OR v.e >= p.b)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY p.account_rk, p.b ORDER BY v.s DESC) = 1),
marks AS (
  SELECT *, CASE WHEN LAG(until) OVER w = b - INTERVAL 1 DAY AND LAG(account_number) OVER w IS NOT DISTINCT FROM account_number
                  AND LAG(char_type) OVER w IS NOT DISTINCT FROM char_type AND LAG(currency_rk) OVER w IS NOT DISTINCT FROM currency_rk
                  AND LAG(currency_code) OVER w IS NOT DISTINCT FROM currency_code THEN 0 ELSE 1 END AS starts
  FROM won WINDOW w AS (PARTITION BY account_rk ORDER BY b)),
runs AS (SELECT *, SUM(starts) OVER (PARTITION BY account_rk ORDER BY b) AS run FROM marks)
SELECT account_rk, MIN(b) AS valid_from, CASE WHEN COUNT(*) = COUNT(until) THEN MAX(until) END AS valid_to,
       account_number, char_type, currency_rk, currency_code
FROM runs GROUP BY account_rk, run, account_number, char_type, currency_rk, currency_code
