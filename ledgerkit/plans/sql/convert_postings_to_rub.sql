-- Posting legs in roubles at the rate in force on their day (1 without rate or version).
WITH legs AS (__LEGS__),
rt AS (SELECT DISTINCT * FROM md_exchange_rate_d),
pairs AS (SELECT DISTINCT oper_date, currency_rk FROM legs WHERE currency_rk IS NOT NULL AND oper_date IS NOT NULL),
rate AS (
  SELECT p.oper_date, p.currency_rk, r.reduced_cource,
         ROW_NUMBER() OVER (PARTITION BY p.oper_date, p.currency_rk ORDER BY r.data_actual_date DESC) AS rn
  FROM pairs p JOIN rt r ON r.currency_rk = p.currency_rk AND r.data_actual_date <= p.oper_date
   AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= p.oper_date))
SELECT l.oper_date, l.account_rk, l.side, l.amount, l.currency_rk,
       CAST(COALESCE(r.reduced_cource, 1) AS DECIMAL(14,8)) AS rate,
       CAST(l.amount * COALESCE(r.reduced_cource, 1) AS DECIMAL(30,10)) AS amount_rub
FROM legs l LEFT JOIN rate r ON r.oper_date = l.oper_date AND r.currency_rk = l.currency_rk AND r.rn = 1
