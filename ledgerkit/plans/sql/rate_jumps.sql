-- Days on which a currency's rate in force changes by more than two percent from the day before.
-- It can only change where a rate row starts or after one ends.
WITH rt AS (SELECT DISTINCT * FROM md_exchange_rate_d),
days AS (
  SELECT currency_rk, data_actual_date AS on_date FROM rt
  UNION SELECT currency_rk, CAST(data_actual_end_date + INTERVAL 1 DAY AS DATE) FROM rt WHERE data_actual_end_date IS NOT NULL),
both_days AS (SELECT *, on_date AS at, 0 AS back FROM days UNION ALL SELECT *, CAST(on_date - INTERVAL 1 DAY AS DATE), 1 FROM days),
pick AS (
  SELECT b.*, r.reduced_cource AS rate,
         ROW_NUMBER() OVER (PARTITION BY b.currency_rk, b.on_date, b.back ORDER BY r.data_actual_date DESC) AS rn
  FROM both_days b JOIN rt r ON r.currency_rk = b.currency_rk AND r.data_actual_date <= b.at
   AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= b.at))
SELECT n.currency_rk, n.on_date, p.rate AS previous_rate, n.rate,
       CASE WHEN p.rate <> 0 THEN CAST(n.rate - p.rate AS DOUBLE) / CAST(abs(p.rate) AS DOUBLE) END AS change
FROM pick n JOIN pick p ON p.currency_rk = n.currency_rk AND p.on_date = n.on_date AND p.back = 1 AND p.rn = 1
WHERE n.back = 0 AND n.rn = 1 AND abs(n.rate - p.rate) > 0.02 * abs(p.rate)
