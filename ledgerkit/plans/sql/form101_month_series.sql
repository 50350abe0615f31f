-- Form 101 for every month of 2018: per ledger account and side of the
-- month's population, rouble opening, turnover and closing, split into
-- rouble accounts, foreign accounts and total.
WITH acc AS (SELECT DISTINCT * FROM md_account_d),
led AS (SELECT DISTINCT * FROM md_ledger_account_s),
months AS (
  SELECT CAST(m AS DATE) AS ms, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS me
  FROM range(DATE '2018-01-01', DATE '2019-01-01', INTERVAL 1 MONTH) t(m)),
popc AS (
  SELECT m.ms, m.me, a.account_rk, a.account_number, a.char_type, a.currency_code,
         ROW_NUMBER() OVER (PARTITION BY m.ms, a.account_rk ORDER BY a.data_actual_date DESC) AS rn
  FROM months m JOIN acc a ON a.data_actual_date <= m.me
   AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= m.ms)),
pop AS (
  SELECT ms, me, account_rk,
         substr(regexp_replace(account_number, '^\s+|\s+$', '', 'g'), 1, 5) AS ledger_account,
         char_type AS characteristic,
         COALESCE(regexp_replace(currency_code, '^\s+|\s+$', '', 'g') IN ('810', '643'), false) AS is_rub
  FROM popc WHERE rn = 1),
turn AS (__TURNOVER__),
bal AS (__BALANCES__),
fig AS (
  SELECT p.ms, p.me, p.ledger_account, p.characteristic, p.is_rub,
         (SELECT b.balance_out_rub FROM bal b WHERE b.account_rk = p.account_rk
           AND b.on_date = CAST(p.ms - INTERVAL 1 DAY AS DATE)) AS b_in,
         (SELECT SUM(t.debet_amount_rub) FROM turn t WHERE t.account_rk = p.account_rk
           AND t.on_date BETWEEN p.ms AND p.me) AS t_deb,
         (SELECT SUM(t.credit_amount_rub) FROM turn t WHERE t.account_rk = p.account_rk
           AND t.on_date BETWEEN p.ms AND p.me) AS t_cre,
         (SELECT b.balance_out_rub FROM bal b WHERE b.account_rk = p.account_rk AND b.on_date = p.me) AS b_out
  FROM pop p),
ch AS (
  SELECT m.ms, l.ledger_account, l.chapter,
         ROW_NUMBER() OVER (PARTITION BY m.ms, l.ledger_account ORDER BY l.start_date DESC) AS rn
  FROM months m JOIN led l ON l.start_date <= m.me AND (l.end_date IS NULL OR l.end_date >= m.ms))
SELECT f.ms AS from_date, f.me AS to_date, c.chapter, f.ledger_account, f.characteristic,
       CAST(COALESCE(SUM(CASE WHEN f.is_rub THEN f.b_in END), 0) AS DECIMAL(30,10)) AS balance_in_rub,
       CAST(COALESCE(SUM(CASE WHEN NOT f.is_rub THEN f.b_in END), 0) AS DECIMAL(30,10)) AS balance_in_val,
       CAST(COALESCE(SUM(f.b_in), 0) AS DECIMAL(30,10)) AS balance_in_total,
       CAST(COALESCE(SUM(CASE WHEN f.is_rub THEN f.t_deb END), 0) AS DECIMAL(30,10)) AS turn_deb_rub,
       CAST(COALESCE(SUM(CASE WHEN NOT f.is_rub THEN f.t_deb END), 0) AS DECIMAL(30,10)) AS turn_deb_val,
       CAST(COALESCE(SUM(f.t_deb), 0) AS DECIMAL(30,10)) AS turn_deb_total,
       CAST(COALESCE(SUM(CASE WHEN f.is_rub THEN f.t_cre END), 0) AS DECIMAL(30,10)) AS turn_cre_rub,
       CAST(COALESCE(SUM(CASE WHEN NOT f.is_rub THEN f.t_cre END), 0) AS DECIMAL(30,10)) AS turn_cre_val,
       CAST(COALESCE(SUM(f.t_cre), 0) AS DECIMAL(30,10)) AS turn_cre_total,
       CAST(COALESCE(SUM(CASE WHEN f.is_rub THEN f.b_out END), 0) AS DECIMAL(30,10)) AS balance_out_rub,
       CAST(COALESCE(SUM(CASE WHEN NOT f.is_rub THEN f.b_out END), 0) AS DECIMAL(30,10)) AS balance_out_val,
       CAST(COALESCE(SUM(f.b_out), 0) AS DECIMAL(30,10)) AS balance_out_total
FROM fig f LEFT JOIN ch c ON c.ms = f.ms AND c.ledger_account = f.ledger_account AND c.rn = 1
GROUP BY f.ms, f.me, c.chapter, f.ledger_account, f.characteristic
