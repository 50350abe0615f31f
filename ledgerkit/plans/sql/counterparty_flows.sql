-- Monthly flows per (debit account, credit account) pair.
SELECT date_trunc('month', oper_date)::DATE AS month_start, debet_account_rk, credit_account_rk,
       COUNT(*) AS postings, CAST(COALESCE(SUM(debet_amount), 0) AS DECIMAL(20,2)) AS debet_amount,
       CAST(COALESCE(SUM(credit_amount), 0) AS DECIMAL(20,2)) AS credit_amount
FROM ft_posting_f
WHERE oper_date IS NOT NULL AND debet_account_rk IS NOT NULL AND credit_account_rk IS NOT NULL
GROUP BY 1, 2, 3
