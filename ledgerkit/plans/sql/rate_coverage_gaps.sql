-- Runs of days in 2017-12-31 to 2018-12-31 on which a currency has no rate in force.
WITH rt AS (SELECT DISTINCT currency_rk, data_actual_date AS s, data_actual_end_date AS e FROM md_exchange_rate_d),
cur AS (SELECT currency_rk FROM md_currency_d UNION SELECT currency_rk FROM md_exchange_rate_d),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2017-12-31', DATE '2019-01-01', INTERVAL 1 DAY) t(d)),
uncovered AS (
  SELECT c.currency_rk, d.day FROM cur c, days d
  WHERE c.currency_rk IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM rt r WHERE r.currency_rk = c.currency_rk AND r.s <= d.day AND (r.e IS NULL OR r.e >= d.day))),
runs AS (
  SELECT currency_rk, day,
         day - CAST(ROW_NUMBER() OVER (PARTITION BY currency_rk ORDER BY day) AS INTEGER) AS grp
  FROM uncovered)
SELECT currency_rk, MIN(day) AS gap_from, MAX(day) AS gap_to, CAST(COUNT(*) AS INTEGER) AS days
FROM runs GROUP BY currency_rk, grp
