-- Runs of days between an account's first and last version start on which no version is valid.
WITH acc AS (SELECT DISTINCT account_rk, data_actual_date AS s, data_actual_end_date AS e FROM md_account_d),
bounds AS (SELECT account_rk, MIN(s) AS first_s, MAX(s) AS last_s FROM acc GROUP BY account_rk),
days AS (
  SELECT b.account_rk, CAST(d AS DATE) AS day
  FROM bounds b, LATERAL (SELECT unnest(range(b.first_s + INTERVAL 1 DAY, b.last_s, INTERVAL 1 DAY)) AS d)),
uncovered AS (
  SELECT d.account_rk, d.day FROM days d
  WHERE NOT EXISTS (SELECT 1 FROM acc a WHERE a.account_rk = d.account_rk AND a.s <= d.day
                    AND (a.e IS NULL OR a.e >= d.day))),
runs AS (
  SELECT account_rk, day,
         day - CAST(ROW_NUMBER() OVER (PARTITION BY account_rk ORDER BY day) AS INTEGER) AS grp
  FROM uncovered)
SELECT account_rk, MIN(day) AS gap_from, MAX(day) AS gap_to, CAST(COUNT(*) AS INTEGER) AS days
FROM runs GROUP BY account_rk, grp
