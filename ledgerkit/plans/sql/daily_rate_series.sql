-- The rate in force for every currency and day of 2017-12-31 to 2018-12-31, with its source row.
WITH rt AS (SELECT DISTINCT * FROM md_exchange_rate_d),
cur AS (SELECT currency_rk FROM md_currency_d UNION SELECT currency_rk FROM md_exchange_rate_d),
days AS (SELECT CAST(d AS DATE) AS on_date FROM range(DATE '2017-12-31', DATE '2019-01-01', INTERVAL 1 DAY) t(d)),
grid AS (SELECT c.currency_rk, d.on_date FROM cur c, days d WHERE c.currency_rk IS NOT NULL),
pick AS (
  SELECT g.currency_rk, g.on_date, r.reduced_cource, r.data_actual_date,
         ROW_NUMBER() OVER (PARTITION BY g.currency_rk, g.on_date ORDER BY r.data_actual_date DESC) AS rn
  FROM grid g JOIN rt r ON r.currency_rk = g.currency_rk AND r.data_actual_date <= g.on_date
   AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= g.on_date))
SELECT g.currency_rk, g.on_date, p.reduced_cource AS rate, p.data_actual_date AS source_date
FROM grid g LEFT JOIN pick p ON p.currency_rk = g.currency_rk AND p.on_date = g.on_date AND p.rn = 1
