-- Monthly posting counts: repeats, missing accounts or amounts, non-positive amounts, self-postings.
WITH g AS (
  SELECT oper_date, credit_account_rk, credit_amount, debet_account_rk, debet_amount, COUNT(*) AS n
  FROM ft_posting_f GROUP BY ALL)
SELECT date_trunc('month', oper_date)::DATE AS month_start, SUM(n) AS rows, SUM(n - 1) AS repeated_rows,
       SUM(CASE WHEN credit_account_rk IS NULL OR debet_account_rk IS NULL THEN n ELSE 0 END) AS null_account_rows,
       SUM(CASE WHEN credit_amount IS NULL OR debet_amount IS NULL THEN n ELSE 0 END) AS null_amount_rows,
       SUM(CASE WHEN credit_amount <= 0 OR debet_amount <= 0 THEN n ELSE 0 END) AS non_positive_rows,
       SUM(CASE WHEN credit_account_rk = debet_account_rk THEN n ELSE 0 END) AS self_rows
FROM g GROUP BY 1
