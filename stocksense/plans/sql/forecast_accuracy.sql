WITH fc AS (
  SELECT matnr, werks, CAST(timezone('Europe/Paris', date_sale) AS DATE) - DATE '2026-03-16' AS day_offset,
         CASE WHEN forecast_kind = 'store' THEN 0 ELSE 1 END AS r,
         CASE WHEN forecast_kind = 'store'
              THEN COALESCE(NULLIF(promo_sales_forecast, 0), regular_sales_forecast, 0)
              ELSE COALESCE(regular_sales_forecast, 0) END AS v
  FROM forecasts WHERE forecast_kind IN ('store', 'platform')),
fc_rank AS (
  SELECT matnr, werks, day_offset, min(r) AS r FROM fc
  WHERE day_offset BETWEEN -3 AND -1 GROUP BY matnr, werks, day_offset),
chosen AS (
  SELECT fc.matnr, fc.werks, fc.day_offset, min(fc.v) AS forecast
  FROM fc JOIN fc_rank k ON fc.matnr = k.matnr AND fc.werks = k.werks AND fc.day_offset = k.day_offset AND fc.r = k.r
  GROUP BY fc.matnr, fc.werks, fc.day_offset),
s AS (
  SELECT matnr, werks, CAST(timezone('Europe/Paris', movement_date) AS DATE) - DATE '2026-03-16' AS day_offset, COALESCE(sum(amount), 0.0) AS sold
  FROM stock_movements WHERE cod_mov = '600' AND movement_date >= (TIMESTAMP '2026-03-13 00:00:00' AT TIME ZONE 'Europe/Paris') AND movement_date < (TIMESTAMP '2026-03-16 00:00:00' AT TIME ZONE 'Europe/Paris')
  GROUP BY ALL),
j AS (SELECT c.werks, c.forecast, COALESCE(s.sold, 0.0) AS sold FROM chosen c
      LEFT JOIN s ON s.matnr = c.matnr AND s.werks = c.werks AND s.day_offset = c.day_offset)
SELECT werks, sum(forecast) AS forecast_total, sum(sold) AS sold_total, sum(abs(forecast - sold)) AS abs_error,
       CASE WHEN sum(sold) <> 0 THEN sum(abs(forecast - sold)) / sum(sold) END AS wape
FROM j GROUP BY werks
