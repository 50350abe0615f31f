-- Per posting day and account over the whole posting table: credit and
-- debit sums in account currency.
WITH legs AS (
  SELECT oper_date AS on_date, credit_account_rk AS account_rk,
         credit_amount AS credit, CAST(NULL AS DECIMAL(20,2)) AS debit FROM ft_posting_f
  UNION ALL
  SELECT oper_date, debet_account_rk, CAST(NULL AS DECIMAL(20,2)), debet_amount FROM ft_posting_f)
SELECT on_date, account_rk,
       CAST(COALESCE(SUM(credit), 0) AS DECIMAL(20,2)) AS credit_amount,
       CAST(COALESCE(SUM(debit), 0) AS DECIMAL(20,2)) AS debet_amount
FROM legs WHERE account_rk IS NOT NULL AND on_date IS NOT NULL
GROUP BY on_date, account_rk
