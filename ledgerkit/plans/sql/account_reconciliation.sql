-- Accounts valid every day from the day before a month to its end with one
-- side: closing minus opening minus signed turnover, in account currency.
WITH acc AS (SELECT DISTINCT * FROM md_account_d),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2017-12-31', DATE '2019-01-01', INTERVAL 1 DAY) t(d)),
cand AS (
  SELECT d.day, a.account_rk, a.char_type,
         ROW_NUMBER() OVER (PARTITION BY d.day, a.account_rk ORDER BY a.data_actual_date DESC) AS rn
  FROM days d JOIN acc a ON a.data_actual_date <= d.day AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= d.day)),
v AS (SELECT day, account_rk, char_type FROM cand WHERE rn = 1),
months AS (
  SELECT CAST(m AS DATE) AS ms, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS me
  FROM range(DATE '2018-01-01', DATE '2019-01-01', INTERVAL 1 MONTH) t(m)),
q AS (
  SELECT m.ms, m.me, v.account_rk, MIN(v.char_type) AS side
  FROM months m JOIN v ON v.day BETWEEN m.ms - INTERVAL 1 DAY AND m.me
  GROUP BY m.ms, m.me, v.account_rk
  HAVING COUNT(*) = datediff('day', m.ms, m.me) + 2 AND COUNT(v.char_type) = COUNT(*)
     AND MIN(v.char_type) = MAX(v.char_type) AND MIN(v.char_type) IN ('А', 'П')),
b AS (__BALANCES__),
t AS (__TURNOVER__),
x AS (
  SELECT q.ms, q.account_rk, q.side, o.balance_out AS opening, c.balance_out AS closing,
         CAST(COALESCE((SELECT SUM(debet_amount) FROM t WHERE t.account_rk = q.account_rk
                        AND t.on_date BETWEEN q.ms AND q.me), 0) AS DECIMAL(20,2)) AS debit,
         CAST(COALESCE((SELECT SUM(credit_amount) FROM t WHERE t.account_rk = q.account_rk
                        AND t.on_date BETWEEN q.ms AND q.me), 0) AS DECIMAL(20,2)) AS credit
  FROM q JOIN b o ON o.account_rk = q.account_rk AND o.on_date = CAST(q.ms - INTERVAL 1 DAY AS DATE)
  LEFT JOIN b c ON c.account_rk = q.account_rk AND c.on_date = q.me)
SELECT ms AS month_start, account_rk, opening, debit, credit, closing,
       CAST(CASE WHEN side = 'А' THEN COALESCE(closing, 0) - COALESCE(opening, 0) - (debit - credit)
                 ELSE COALESCE(closing, 0) - COALESCE(opening, 0) - (credit - debit) END AS DECIMAL(20,2)) AS difference
FROM x
