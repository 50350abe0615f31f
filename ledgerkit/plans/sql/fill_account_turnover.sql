-- Daily turnover per account for 2018, in account currency and roubles.
WITH acc AS (SELECT DISTINCT * FROM md_account_d),
rt AS (SELECT DISTINCT * FROM md_exchange_rate_d),
legs AS (
  SELECT oper_date AS on_date, credit_account_rk AS account_rk,
         credit_amount AS credit, CAST(NULL AS DECIMAL(20,2)) AS debit FROM ft_posting_f
  UNION ALL
  SELECT oper_date, debet_account_rk, CAST(NULL AS DECIMAL(20,2)), debet_amount FROM ft_posting_f),
daily AS (
  SELECT on_date, account_rk,
         CAST(COALESCE(SUM(credit), 0) AS DECIMAL(20,2)) AS credit_amount,
         CAST(COALESCE(SUM(debit), 0) AS DECIMAL(20,2)) AS debet_amount
  FROM legs
  WHERE account_rk IS NOT NULL AND on_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
  GROUP BY on_date, account_rk),
ver AS (
  SELECT d.on_date, d.account_rk, a.currency_rk,
         ROW_NUMBER() OVER (PARTITION BY d.on_date, d.account_rk ORDER BY a.data_actual_date DESC) AS rn
  FROM daily d JOIN acc a ON a.account_rk = d.account_rk AND a.data_actual_date <= d.on_date
   AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= d.on_date)),
ccy AS (SELECT on_date, account_rk, currency_rk FROM ver WHERE rn = 1),
rate AS (
  SELECT c.on_date, c.account_rk, r.reduced_cource,
         ROW_NUMBER() OVER (PARTITION BY c.on_date, c.account_rk ORDER BY r.data_actual_date DESC) AS rn
  FROM ccy c JOIN rt r ON r.currency_rk = c.currency_rk AND r.data_actual_date <= c.on_date
   AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= c.on_date))
SELECT d.on_date, d.account_rk,
       d.credit_amount, CAST(d.credit_amount * COALESCE(r.reduced_cource, 1) AS DECIMAL(30,10)) AS credit_amount_rub,
       d.debet_amount, CAST(d.debet_amount * COALESCE(r.reduced_cource, 1) AS DECIMAL(30,10)) AS debet_amount_rub
FROM daily d LEFT JOIN rate r ON r.on_date = d.on_date AND r.account_rk = d.account_rk AND r.rn = 1
