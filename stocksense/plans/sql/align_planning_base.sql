WITH fc AS (
  SELECT matnr, werks, CAST(timezone('Europe/Paris', date_sale) AS DATE) - DATE '2026-03-15' AS day_offset,
         CASE WHEN forecast_kind = 'store' THEN 0 ELSE 1 END AS r,
         CASE WHEN forecast_kind = 'store'
              THEN COALESCE(NULLIF(promo_sales_forecast, 0), regular_sales_forecast, 0)
              ELSE COALESCE(regular_sales_forecast, 0) END AS v
  FROM forecasts WHERE forecast_kind IN ('store', 'platform')),
fc_rank AS (
  SELECT matnr, werks, day_offset, min(r) AS r FROM fc
  WHERE day_offset BETWEEN 0 AND 102 GROUP BY matnr, werks, day_offset),
chosen AS (
  SELECT fc.matnr, fc.werks, fc.day_offset, min(fc.v) AS forecast
  FROM fc JOIN fc_rank k ON fc.matnr = k.matnr AND fc.werks = k.werks AND fc.day_offset = k.day_offset AND fc.r = k.r
  GROUP BY fc.matnr, fc.werks, fc.day_offset),
act AS (
  SELECT * FROM (
    SELECT matnr, werks, rotation, nsp, ts_nsp, nst, ts_nst,
           row_number() OVER (PARTITION BY matnr, werks ORDER BY ts_update_dlk DESC NULLS LAST, nsp DESC NULLS LAST,
             nst DESC NULLS LAST, rotation DESC NULLS LAST, ts_nsp DESC NULLS LAST, ts_nst DESC NULLS LAST) AS rn
    FROM assortment WHERE mmsta = 'Z2') WHERE rn = 1),
fc_arr AS (
  SELECT p.matnr, p.werks, list(c.forecast ORDER BY k.k) AS sales_forecast
  FROM (SELECT DISTINCT matnr, werks FROM chosen) p CROSS JOIN range(0, 103) k(k)
  LEFT JOIN chosen c ON c.matnr = p.matnr AND c.werks = p.werks AND c.day_offset = k.k
  GROUP BY p.matnr, p.werks),
prev_base AS (
  SELECT a.matnr, a.werks, DATE '2026-03-15' AS date_sale, m.sector, m.meins AS unidad_medida,
         CASE WHEN a.ts_nsp < (TIMESTAMP '2026-03-15 00:00:00' AT TIME ZONE 'Europe/Paris') THEN a.nsp END AS nsp,
         CASE WHEN a.ts_nst < (TIMESTAMP '2026-03-15 00:00:00' AT TIME ZONE 'Europe/Paris') THEN a.nst END AS nst,
         a.rotation, f.sales_forecast
  FROM act a LEFT JOIN article_master m ON m.matnr = a.matnr
  LEFT JOIN fc_arr f ON f.matnr = a.matnr AND f.werks = a.werks
  WHERE m.zzlogistical_mat IS NULL OR m.zzlogistical_mat IN ('', 'S'))
SELECT b.matnr, b.werks, CAST(k.k AS INTEGER) AS day_offset, COALESCE(b.sales_forecast[k.k + 2], 0.0) AS forecast
FROM prev_base b CROSS JOIN range(0, 16) k(k)
