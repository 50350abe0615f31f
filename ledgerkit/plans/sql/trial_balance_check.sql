-- Monthly Form 101 rows whose closing differs from opening plus signed turnover.
WITH f AS (SELECT * FROM (__FORM101__) WHERE characteristic IN ('А', 'П')),
x AS (
  SELECT from_date, ledger_account, characteristic, balance_out_total,
         CAST(CASE WHEN characteristic = 'А' THEN balance_in_total + turn_deb_total - turn_cre_total
                   ELSE balance_in_total - turn_deb_total + turn_cre_total END AS DECIMAL(30,10)) AS expected_out_total
  FROM f)
SELECT from_date, ledger_account, characteristic, expected_out_total, balance_out_total,
       CAST(balance_out_total - expected_out_total AS DECIMAL(30,10)) AS difference
FROM x WHERE balance_out_total <> expected_out_total
