-- Posting legs with the currency and start of the account's version valid on the posting day.
WITH acc AS (SELECT DISTINCT * FROM md_account_d),
legs AS (
  SELECT oper_date, credit_account_rk AS account_rk, 'credit' AS side, credit_amount AS amount FROM ft_posting_f
  UNION ALL
  SELECT oper_date, debet_account_rk, 'debit', debet_amount FROM ft_posting_f),
pairs AS (SELECT DISTINCT oper_date, account_rk FROM legs WHERE account_rk IS NOT NULL),
ver AS (
  SELECT p.oper_date, p.account_rk, a.currency_rk, a.data_actual_date,
         ROW_NUMBER() OVER (PARTITION BY p.oper_date, p.account_rk ORDER BY a.data_actual_date DESC) AS rn
  FROM pairs p JOIN acc a ON a.account_rk = p.account_rk AND a.data_actual_date <= p.oper_date
   AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= p.oper_date))
SELECT l.oper_date, l.account_rk, l.side, l.amount, v.currency_rk, v.data_actual_date AS version_start
FROM legs l LEFT JOIN ver v ON v.oper_date = l.oper_date AND v.account_rk = l.account_rk AND v.rn = 1
WHERE l.account_rk IS NOT NULL
