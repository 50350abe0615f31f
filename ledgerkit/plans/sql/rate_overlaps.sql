-- Pairs of rate rows of one currency whose intervals share a day, and whether the rates differ.
WITH v AS (SELECT DISTINCT currency_rk, data_actual_date AS s, data_actual_end_date AS e, reduced_cource AS r
           FROM md_exchange_rate_d WHERE data_actual_end_date IS NULL OR data_actual_end_date >= data_actual_date)
SELECT a.currency_rk, a.s AS first_start, b.s AS second_start, b.s AS overlap_from,
       CASE WHEN a.e IS NULL THEN b.e WHEN b.e IS NULL THEN a.e ELSE least(a.e, b.e) END AS overlap_to,
       a.r <> b.r AS rates_differ
FROM v a JOIN v b ON a.currency_rk = b.currency_rk AND a.s < b.s AND (a.e IS NULL OR a.e >= b.s)
