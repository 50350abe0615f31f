-- Stored balances whose account is unknown or has no version valid on the next day.
WITH b AS (SELECT DISTINCT * FROM ft_balance_f)
SELECT b.on_date, b.account_rk, b.balance_out,
       CASE WHEN NOT EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = b.account_rk) THEN 'unknown_account'
            ELSE 'not_valid_next_day' END AS reason
FROM b
WHERE NOT EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = b.account_rk
                  AND a.data_actual_date <= b.on_date + INTERVAL 1 DAY
                  AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= b.on_date + INTERVAL 1 DAY))
