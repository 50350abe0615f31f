-- Posting legs whose account is NULL, unknown, or has no version valid on the posting day.
WITH acc AS (SELECT DISTINCT * FROM md_account_d),
legs AS (
  SELECT oper_date, credit_account_rk AS account_rk, 'credit' AS side, credit_amount AS amount FROM ft_posting_f
  UNION ALL
  SELECT oper_date, debet_account_rk, 'debit', debet_amount FROM ft_posting_f)
SELECT l.oper_date, l.account_rk, l.side, l.amount,
       CASE WHEN l.account_rk IS NULL THEN 'null_account'
            WHEN NOT EXISTS (SELECT 1 FROM acc a WHERE a.account_rk = l.account_rk) THEN 'unknown_account'
            ELSE 'not_valid_on_day' END AS reason
FROM legs l
WHERE l.account_rk IS NULL
   OR NOT EXISTS (SELECT 1 FROM acc a WHERE a.account_rk = l.account_rk AND a.data_actual_date <= l.oper_date
                  AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= l.oper_date))
