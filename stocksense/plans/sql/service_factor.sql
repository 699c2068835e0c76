WITH sf_row AS (
  SELECT * FROM (
    SELECT matnr, werks, nsp, ts_nsp, nst, ts_nst,
           row_number() OVER (PARTITION BY matnr, werks ORDER BY ts_update_dlk DESC NULLS LAST, nsp DESC NULLS LAST,
             nst DESC NULLS LAST, ts_nsp DESC NULLS LAST, ts_nst DESC NULLS LAST) AS rn
    FROM assortment) WHERE rn = 1),
sf AS (
  SELECT matnr, werks,
         CASE WHEN ts_nsp < (TIMESTAMP '2026-03-16 00:00:00' AT TIME ZONE 'Europe/Paris') AND nsp BETWEEN 20 AND 80 THEN nsp ELSE 100.0 END AS nsp_used,
         CASE WHEN ts_nst < (TIMESTAMP '2026-03-16 00:00:00' AT TIME ZONE 'Europe/Paris') AND nst BETWEEN 10 AND 90 THEN nst ELSE 100.0 END AS nst_used,
         (CASE WHEN ts_nsp < (TIMESTAMP '2026-03-16 00:00:00' AT TIME ZONE 'Europe/Paris') AND nsp BETWEEN 20 AND 80 THEN nsp ELSE 100.0 END / 100.0)
         * (CASE WHEN ts_nst < (TIMESTAMP '2026-03-16 00:00:00' AT TIME ZONE 'Europe/Paris') AND nst BETWEEN 10 AND 90 THEN nst ELSE 100.0 END / 100.0) AS ns
  FROM sf_row)
SELECT matnr, werks, nsp_used, nst_used, ns FROM sf
