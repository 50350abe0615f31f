-- Every posting leg of 2018 with its counterparty and the account's balances before and after the day.
WITH legs AS (
  SELECT oper_date AS on_date, credit_account_rk AS account_rk, 'credit' AS side, debet_account_rk AS counterparty_rk, credit_amount AS amount
  FROM ft_posting_f
  UNION ALL SELECT oper_date, debet_account_rk, 'debit', credit_account_rk, debet_amount FROM ft_posting_f),
bal AS (SELECT on_date, account_rk, MAX(balance_out) AS balance_out FROM (__BALANCES__) GROUP BY ALL)
SELECT l.on_date, l.account_rk, l.side, l.counterparty_rk, l.amount, COALESCE(o.balance_out, 0) AS opening, c.balance_out AS closing
FROM legs l
LEFT JOIN bal o ON o.account_rk = l.account_rk AND o.on_date = l.on_date - INTERVAL 1 DAY
LEFT JOIN bal c ON c.account_rk = l.account_rk AND c.on_date = l.on_date
WHERE l.account_rk IS NOT NULL AND l.on_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
