-- Pairs of versions of one account whose validity intervals share a day.
WITH v AS (SELECT DISTINCT account_rk, data_actual_date AS s, data_actual_end_date AS e FROM md_account_d
           WHERE data_actual_end_date IS NULL OR data_actual_end_date >= data_actual_date)
SELECT a.account_rk, a.s AS first_start, b.s AS second_start, b.s AS overlap_from,
       CASE WHEN a.e IS NULL THEN b.e WHEN b.e IS NULL THEN a.e ELSE least(a.e, b.e) END AS overlap_to
FROM v a JOIN v b ON a.account_rk = b.account_rk AND a.s < b.s AND (a.e IS NULL OR a.e >= b.s)
