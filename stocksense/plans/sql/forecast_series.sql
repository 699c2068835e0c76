WITH fc AS (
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
  GROUP BY fc.matnr, fc.werks, fc.day_offset)
SELECT matnr, werks, CAST(day_offset AS INTEGER) AS day_offset, forecast FROM chosen
