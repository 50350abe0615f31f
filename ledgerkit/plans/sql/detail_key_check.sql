-- Keys of the keyed detail tables with a NULL part or two or more distinct rows.
WITH k AS (
  SELECT 'ft_balance_f' AS table_name,
         concat_ws('|', COALESCE(CAST(on_date AS VARCHAR), ''), COALESCE(CAST(account_rk AS VARCHAR), '')) AS key_text,
         on_date IS NULL OR account_rk IS NULL AS has_null, COUNT(*) AS variants
  FROM (SELECT DISTINCT * FROM ft_balance_f) GROUP BY on_date, account_rk
  UNION ALL
  SELECT 'md_account_d', concat_ws('|', COALESCE(CAST(data_actual_date AS VARCHAR), ''), COALESCE(CAST(account_rk AS VARCHAR), '')),
         data_actual_date IS NULL OR account_rk IS NULL, COUNT(*)
  FROM (SELECT DISTINCT * FROM md_account_d) GROUP BY data_actual_date, account_rk
  UNION ALL
  SELECT 'md_currency_d', concat_ws('|', COALESCE(CAST(currency_rk AS VARCHAR), ''), COALESCE(CAST(data_actual_date AS VARCHAR), '')),
         currency_rk IS NULL OR data_actual_date IS NULL, COUNT(*)
  FROM (SELECT DISTINCT * FROM md_currency_d) GROUP BY currency_rk, data_actual_date
  UNION ALL
  SELECT 'md_exchange_rate_d', concat_ws('|', COALESCE(CAST(data_actual_date AS VARCHAR), ''), COALESCE(CAST(currency_rk AS VARCHAR), '')),
         data_actual_date IS NULL OR currency_rk IS NULL, COUNT(*)
  FROM (SELECT DISTINCT * FROM md_exchange_rate_d) GROUP BY data_actual_date, currency_rk
  UNION ALL
  SELECT 'md_ledger_account_s', concat_ws('|', COALESCE(ledger_account, ''), COALESCE(CAST(start_date AS VARCHAR), '')),
         ledger_account IS NULL OR start_date IS NULL, COUNT(*)
  FROM (SELECT DISTINCT * FROM md_ledger_account_s) GROUP BY ledger_account, start_date)
SELECT table_name, key_text, CASE WHEN has_null THEN 'null_key' ELSE 'conflict' END AS problem, variants
FROM k WHERE has_null OR variants >= 2
