WITH sales AS (
  SELECT matnr, werks, COALESCE(SUM(amount), 0.0) AS sold, MAX(ts_update_dlk) AS last_update
  FROM stock_movements
  WHERE cod_mov = '600' AND movement_date >= (TIMESTAMP '2026-03-16 00:00:00' AT TIME ZONE 'Europe/Paris') AND movement_date < (TIMESTAMP '2026-03-17 00:00:00' AT TIME ZONE 'Europe/Paris')
  GROUP BY matnr, werks)
SELECT * FROM sales
