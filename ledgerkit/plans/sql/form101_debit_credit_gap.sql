-- Per month and cause, the postings whose sides count differently in Form 101, and by how much.
WITH post AS (SELECT row_number() OVER () AS id, * FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'),
legs AS (
  SELECT id, oper_date, 1 AS sign, debet_account_rk AS account_rk, debet_amount AS amount FROM post
  UNION ALL SELECT id, oper_date, -1, credit_account_rk, credit_amount FROM post),
valid AS (SELECT month_start, account_rk FROM (__VALID_MONTH__)),
acc AS (SELECT DISTINCT * FROM md_account_d),
days AS (SELECT DISTINCT oper_date, account_rk FROM legs WHERE account_rk IS NOT NULL),
ver AS (
  SELECT d.oper_date, d.account_rk, a.currency_rk,
         COALESCE(regexp_replace(a.currency_code, '^\s+|\s+$', '', 'g') IN ('810', '643'), false) AS is_rub
  FROM days d JOIN acc a ON a.account_rk = d.account_rk AND a.data_actual_date <= d.oper_date
   AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= d.oper_date)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY d.oper_date, d.account_rk ORDER BY a.data_actual_date DESC) = 1),
rate AS (
  SELECT p.oper_date, p.currency_rk, r.reduced_cource
  FROM (SELECT DISTINCT oper_date, currency_rk FROM ver) p
  JOIN (SELECT DISTINCT * FROM md_exchange_rate_d) r ON r.currency_rk = p.currency_rk AND r.data_actual_date <= p.oper_date
   AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= p.oper_date)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY p.oper_date, p.currency_rk ORDER BY r.data_actual_date DESC) = 1),
seen AS (
  SELECT l.id, l.oper_date, l.sign, v.currency_rk, l.account_rk IS NULL OR l.amount IS NULL AS missing, m.account_rk IS NULL AS outside,
         v.account_rk IS NULL AS unknown, NOT COALESCE(v.is_rub, false) AND r.oper_date IS NULL AS unrated,
         CASE WHEN m.account_rk IS NULL THEN 0 ELSE COALESCE(l.amount * COALESCE(r.reduced_cource, 1), 0) END AS amount_rub
  FROM legs l
  LEFT JOIN valid m ON m.account_rk = l.account_rk AND m.month_start = date_trunc('month', l.oper_date)
  LEFT JOIN ver v ON v.account_rk = l.account_rk AND v.oper_date = l.oper_date
  LEFT JOIN rate r ON r.currency_rk = v.currency_rk AND r.oper_date = l.oper_date),
gaps AS (
  SELECT CAST(date_trunc('month', d.oper_date) AS DATE) AS month_start, d.amount_rub - c.amount_rub AS gap,
         CASE WHEN d.missing OR c.missing THEN 'missing' WHEN d.outside OR c.outside THEN 'not_in_report'
              WHEN d.unknown OR c.unknown THEN 'no_version' WHEN d.unrated OR c.unrated THEN 'no_rate'
              WHEN d.currency_rk IS DISTINCT FROM c.currency_rk THEN 'exchange' ELSE 'other' END AS cause
  FROM seen d JOIN seen c ON c.id = d.id AND d.sign = 1 AND c.sign = -1)
SELECT month_start, cause, COUNT(*) AS postings, CAST(SUM(gap) AS DECIMAL(30,10)) AS gap_rub FROM gaps WHERE gap <> 0 GROUP BY ALL
