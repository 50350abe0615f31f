-- The version of every account valid on 2018-06-30 (latest start wins).
WITH acc AS (SELECT DISTINCT * FROM md_account_d),
valid AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) AS rn
  FROM acc WHERE data_actual_date <= DATE '2018-06-30'
   AND (data_actual_end_date IS NULL OR data_actual_end_date >= DATE '2018-06-30'))
SELECT account_rk, data_actual_date, data_actual_end_date, account_number, char_type, currency_rk, currency_code
FROM valid WHERE rn = 1
