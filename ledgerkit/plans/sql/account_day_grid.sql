-- Every account and valid day of 2018 with that day's turnover, zero on quiet days.
WITH acc AS (SELECT DISTINCT * FROM md_account_d),
days AS (SELECT CAST(d AS DATE) AS on_date FROM range(DATE '2018-01-01', DATE '2019-01-01', INTERVAL 1 DAY) t(d)),
cand AS (
  SELECT d.on_date, a.account_rk, a.char_type,
         ROW_NUMBER() OVER (PARTITION BY d.on_date, a.account_rk ORDER BY a.data_actual_date DESC) AS rn
  FROM days d JOIN acc a ON a.data_actual_date <= d.on_date
   AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= d.on_date)),
t AS (__TURNOVER__)
SELECT c.on_date, c.account_rk, c.char_type,
       COALESCE(t.credit_amount, 0) AS credit_amount, COALESCE(t.credit_amount_rub, 0) AS credit_amount_rub,
       COALESCE(t.debet_amount, 0) AS debet_amount, COALESCE(t.debet_amount_rub, 0) AS debet_amount_rub
FROM cand c LEFT JOIN t ON t.on_date = c.on_date AND t.account_rk = c.account_rk
WHERE c.rn = 1
