WITH RECURSIVE fc AS (
  SELECT matnr, werks, CAST(timezone('Europe/Paris', date_sale) AS DATE) - DATE '2026-03-16' AS day_offset,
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
base AS (
  SELECT a.matnr, a.werks, DATE '2026-03-16' AS date_sale, m.sector, m.meins AS unidad_medida,
         CASE WHEN a.ts_nsp < (TIMESTAMP '2026-03-16 00:00:00' AT TIME ZONE 'Europe/Paris') THEN a.nsp END AS nsp,
         CASE WHEN a.ts_nst < (TIMESTAMP '2026-03-16 00:00:00' AT TIME ZONE 'Europe/Paris') THEN a.nst END AS nst,
         a.rotation, f.sales_forecast
  FROM act a LEFT JOIN article_master m ON m.matnr = a.matnr
  LEFT JOIN fc_arr f ON f.matnr = a.matnr AND f.werks = a.werks
  WHERE m.zzlogistical_mat IS NULL OR m.zzlogistical_mat IN ('', 'S')),
stk AS (
  SELECT matnr, werks, unit_measure, amount FROM (
    SELECT matnr, werks, unit_measure, COALESCE(amount, 0.0) AS amount,
           row_number() OVER (PARTITION BY matnr, werks ORDER BY COALESCE(amount, 0.0) DESC, unit_measure DESC NULLS LAST) AS rn
    FROM stock_positions WHERE stock_type = 1) WHERE rn = 1),
sales AS (
  SELECT matnr, werks, COALESCE(SUM(amount), 0.0) AS sold, MAX(ts_update_dlk) AS last_update
  FROM stock_movements
  WHERE cod_mov = '600' AND movement_date >= (TIMESTAMP '2026-03-16 00:00:00' AT TIME ZONE 'Europe/Paris') AND movement_date < (TIMESTAMP '2026-03-17 00:00:00' AT TIME ZONE 'Europe/Paris')
  GROUP BY matnr, werks),
prof AS (
  SELECT werks, bool_and(COALESCE(type_store, TRUE)) AS is_open,
         bool_or(COALESCE(list_has_any(capacity_ids, [5, 6, 7, 8, 9]), FALSE)) AS is_pp
  FROM stores GROUP BY werks),
res AS (
  SELECT matnr, werks, CAST(timezone('Europe/Paris', order_date) AS DATE) - DATE '2026-03-16' AS day_offset, SUM(COALESCE(amount, 0.0)) AS amount
  FROM customer_reservations
  WHERE order_date IS NOT NULL AND order_date >= (TIMESTAMP '2026-03-16 00:00:00' AT TIME ZONE 'Europe/Paris') AND order_date < (TIMESTAMP '2026-04-01 00:00:00' AT TIME ZONE 'Europe/Paris')
  GROUP BY ALL),
inputs AS (
  SELECT b.matnr, b.werks, b.sector, COALESCE(s.unit_measure, b.unidad_medida, 'EA') AS unidad_medida,
         COALESCE(p.is_pp, FALSE) AS is_pp,
         CASE lower(b.rotation) WHEN 'a+' THEN 20.0 WHEN 'a' THEN 40.0 WHEN 'b' THEN 60.0 WHEN 'c' THEN 80.0 ELSE 60.0 END AS pct,
         COALESCE(s.amount, 0.0) AS stock,
         CASE WHEN COALESCE(p.is_open, TRUE) THEN greatest(0.0, COALESCE(b.sales_forecast[1], 0.0) - COALESCE(sa.sold, 0.0)) ELSE 0.0 END AS demand,
         b.sales_forecast AS f
  FROM base b LEFT JOIN stk s ON s.matnr = b.matnr AND s.werks = b.werks
  LEFT JOIN sales sa ON sa.matnr = b.matnr AND sa.werks = b.werks
  LEFT JOIN prof p ON p.werks = b.werks),
rec AS (
  SELECT i.matnr, i.werks, 0 AS k, CASE WHEN i.unidad_medida = 'EA' THEN greatest(0.0, floor(i.stock * (i.pct / 100.0) - i.demand + 0.0 - COALESCE(r0.amount, 0.0))::DOUBLE) ELSE greatest(0.0, ceil((i.stock * (i.pct / 100.0) - i.demand + 0.0 - COALESCE(r0.amount, 0.0))::VARCHAR::DECIMAL(38,18) * 1000 - 0.5)::DOUBLE / 1000) END AS atp FROM inputs i LEFT JOIN res r0 ON r0.matnr = i.matnr AND r0.werks = i.werks AND r0.day_offset = 0
  UNION ALL
  SELECT r.matnr, r.werks, r.k + 1, CASE WHEN i.unidad_medida = 'EA' THEN greatest(0.0, floor(r.atp - COALESCE(i.f[r.k + 2], 0.0) - COALESCE(rs.amount, 0.0) + 0.0)::DOUBLE) ELSE greatest(0.0, ceil((r.atp - COALESCE(i.f[r.k + 2], 0.0) - COALESCE(rs.amount, 0.0) + 0.0)::VARCHAR::DECIMAL(38,18) * 1000 - 0.5)::DOUBLE / 1000) END
  FROM rec r JOIN inputs i ON i.matnr = r.matnr AND i.werks = r.werks LEFT JOIN res rs ON rs.matnr = r.matnr AND rs.werks = r.werks AND rs.day_offset = r.k + 1
  WHERE r.k < 15)
SELECT r.matnr, r.werks, CAST(r.k AS INTEGER) AS day_offset, i.unidad_medida, r.atp
FROM rec r JOIN inputs i ON i.matnr = r.matnr AND i.werks = r.werks
