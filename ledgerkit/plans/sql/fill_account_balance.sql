-- Daily balances from the 2017-12-31 seed through 2018-12-31. A balance is
-- the previous day's (0 after a gap) plus signed turnover of the day: within
-- a run of consecutive valid days it is a running sum, and only a run that
-- starts on 2018-01-01 carries the seed balance.
WITH acc AS (SELECT DISTINCT * FROM md_account_d),
rt AS (SELECT DISTINCT * FROM md_exchange_rate_d),
seedrows AS (SELECT DISTINCT * FROM ft_balance_f WHERE on_date = DATE '2017-12-31'),
seedrate AS (
  SELECT s.account_rk, r.reduced_cource,
         ROW_NUMBER() OVER (PARTITION BY s.account_rk ORDER BY r.data_actual_date DESC) AS rn
  FROM seedrows s JOIN rt r ON r.currency_rk = s.currency_rk AND r.data_actual_date <= s.on_date
   AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= s.on_date)),
seed AS (
  SELECT s.on_date, s.account_rk, s.balance_out,
         CAST(s.balance_out * COALESCE(r.reduced_cource, 1) AS DECIMAL(30,10)) AS balance_out_rub
  FROM seedrows s LEFT JOIN seedrate r ON r.account_rk = s.account_rk AND r.rn = 1),
days AS (SELECT CAST(d AS DATE) AS on_date FROM range(DATE '2018-01-01', DATE '2019-01-01', INTERVAL 1 DAY) t(d)),
cand AS (
  SELECT d.on_date, a.account_rk, a.char_type,
         ROW_NUMBER() OVER (PARTITION BY d.on_date, a.account_rk ORDER BY a.data_actual_date DESC) AS rn
  FROM days d JOIN acc a ON a.data_actual_date <= d.on_date
   AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= d.on_date)),
grid AS (SELECT on_date, account_rk, char_type FROM cand WHERE rn = 1 AND char_type IN ('А', 'П')),
turn AS (__TURNOVER__),
signed AS (
  SELECT g.on_date, g.account_rk,
         CASE WHEN g.char_type = 'А' THEN COALESCE(t.debet_amount, 0) - COALESCE(t.credit_amount, 0)
              ELSE COALESCE(t.credit_amount, 0) - COALESCE(t.debet_amount, 0) END AS s,
         CASE WHEN g.char_type = 'А' THEN COALESCE(t.debet_amount_rub, 0) - COALESCE(t.credit_amount_rub, 0)
              ELSE COALESCE(t.credit_amount_rub, 0) - COALESCE(t.debet_amount_rub, 0) END AS s_rub
  FROM grid g LEFT JOIN turn t ON t.on_date = g.on_date AND t.account_rk = g.account_rk),
marks AS (
  SELECT *, CASE WHEN LAG(on_date) OVER (PARTITION BY account_rk ORDER BY on_date) = on_date - INTERVAL 1 DAY
                 THEN 0 ELSE 1 END AS new_run
  FROM signed),
runs AS (SELECT *, SUM(new_run) OVER (PARTITION BY account_rk ORDER BY on_date) AS run_no FROM marks),
firsts AS (SELECT account_rk, run_no, MIN(on_date) AS run_start FROM runs GROUP BY account_rk, run_no)
SELECT on_date, account_rk, balance_out, balance_out_rub FROM seed
UNION ALL
SELECT r.on_date, r.account_rk,
       CAST(CASE WHEN f.run_start = DATE '2018-01-01' THEN COALESCE(sd.balance_out, 0) ELSE 0 END
            + SUM(r.s) OVER (PARTITION BY r.account_rk, r.run_no ORDER BY r.on_date) AS DECIMAL(20,2)),
       CAST(CASE WHEN f.run_start = DATE '2018-01-01' THEN COALESCE(sd.balance_out_rub, 0) ELSE 0 END
            + SUM(r.s_rub) OVER (PARTITION BY r.account_rk, r.run_no ORDER BY r.on_date) AS DECIMAL(30,10))
FROM runs r JOIN firsts f ON f.account_rk = r.account_rk AND f.run_no = r.run_no
LEFT JOIN seed sd ON sd.account_rk = r.account_rk
