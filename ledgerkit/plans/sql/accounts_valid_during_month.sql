-- Per month of 2018, each account valid in it with its latest overlapping version.
WITH acc AS (SELECT DISTINCT * FROM md_account_d),
months AS (
  SELECT CAST(m AS DATE) AS ms, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS me
  FROM range(DATE '2018-01-01', DATE '2019-01-01', INTERVAL 1 MONTH) t(m)),
pick AS (
  SELECT m.ms, a.*, ROW_NUMBER() OVER (PARTITION BY m.ms, a.account_rk ORDER BY a.data_actual_date DESC) AS rn
  FROM months m JOIN acc a ON a.data_actual_date <= m.me
   AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= m.ms))
SELECT ms AS month_start, account_rk, data_actual_date, data_actual_end_date, account_number, char_type,
       currency_rk, currency_code
FROM pick WHERE rn = 1
