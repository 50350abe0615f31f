-- Each account's closing balances as maximal runs of consecutive days with the same amounts.
WITH b AS (SELECT * FROM (__BALANCES__)),
marks AS (
  SELECT *, CASE WHEN LAG(on_date) OVER w = on_date - INTERVAL 1 DAY
                  AND LAG(balance_out) OVER w IS NOT DISTINCT FROM balance_out
                  AND LAG(balance_out_rub) OVER w IS NOT DISTINCT FROM balance_out_rub THEN 0 ELSE 1 END AS starts
  FROM b WINDOW w AS (PARTITION BY account_rk ORDER BY on_date)),
runs AS (SELECT *, SUM(starts) OVER (PARTITION BY account_rk ORDER BY on_date) AS run FROM marks)
SELECT account_rk, MIN(on_date) AS valid_from, MAX(on_date) AS valid_to, balance_out, balance_out_rub
FROM runs GROUP BY account_rk, run, balance_out, balance_out_rub
