-- Per account over all postings: first and last day, legs, active days, counterparties.
WITH legs AS (
  SELECT oper_date, credit_account_rk AS account_rk, debet_account_rk AS other FROM ft_posting_f
  UNION ALL SELECT oper_date, debet_account_rk, credit_account_rk FROM ft_posting_f)
SELECT account_rk, MIN(oper_date) AS first_date, MAX(oper_date) AS last_date, COUNT(*) AS legs,
       COUNT(DISTINCT oper_date) AS active_days,
       COUNT(DISTINCT CASE WHEN other <> account_rk THEN other END) AS counterparties
FROM legs WHERE account_rk IS NOT NULL GROUP BY account_rk
