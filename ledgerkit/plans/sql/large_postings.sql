-- Postings whose debit leg is worth at least ten million roubles on its day.
WITH acc AS (SELECT DISTINCT * FROM md_account_d),
rt AS (SELECT DISTINCT * FROM md_exchange_rate_d),
p AS (SELECT *, ROW_NUMBER() OVER () AS pid FROM ft_posting_f),
v AS (
  SELECT p.pid, a.currency_rk,
         ROW_NUMBER() OVER (PARTITION BY p.pid ORDER BY a.data_actual_date DESC) AS rn
  FROM p JOIN acc a ON a.account_rk = p.debet_account_rk AND a.data_actual_date <= p.oper_date
   AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= p.oper_date)),
r AS (
  SELECT v.pid, r.reduced_cource,
         ROW_NUMBER() OVER (PARTITION BY v.pid ORDER BY r.data_actual_date DESC) AS rn
  FROM v JOIN p ON p.pid = v.pid JOIN rt r ON r.currency_rk = v.currency_rk AND r.data_actual_date <= p.oper_date
   AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= p.oper_date)
  WHERE v.rn = 1),
x AS (
  SELECT p.oper_date, p.credit_account_rk, p.credit_amount, p.debet_account_rk, p.debet_amount,
         CAST(p.debet_amount * COALESCE(r.reduced_cource, 1) AS DECIMAL(30,10)) AS debet_amount_rub
  FROM p LEFT JOIN r ON r.pid = p.pid AND r.rn = 1)
SELECT * FROM x WHERE debet_amount_rub >= 10000000
