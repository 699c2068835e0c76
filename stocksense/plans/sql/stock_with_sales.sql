WITH stk AS (
  SELECT matnr, werks, unit_measure, amount FROM (
    SELECT matnr, werks, unit_measure, COALESCE(amount, 0.0) AS amount,
           row_number() OVER (PARTITION BY matnr, werks ORDER BY COALESCE(amount, 0.0) DESC, unit_measure DESC NULLS LAST) AS rn
    FROM stock_positions WHERE stock_type = 1) WHERE rn = 1),
sales AS (
  SELECT matnr, werks, COALESCE(SUM(amount), 0.0) AS sold, MAX(ts_update_dlk) AS last_update
  FROM stock_movements
  WHERE cod_mov = '600' AND movement_date >= (TIMESTAMP '2026-03-16 00:00:00' AT TIME ZONE 'Europe/Paris') AND movement_date < (TIMESTAMP '2026-03-17 00:00:00' AT TIME ZONE 'Europe/Paris')
  GROUP BY matnr, werks)
SELECT COALESCE(s.matnr, x.matnr) AS matnr, COALESCE(s.werks, x.werks) AS werks, s.unit_measure,
       COALESCE(s.amount, 0.0) AS stock, COALESCE(x.sold, 0.0) AS sold
FROM stk s FULL OUTER JOIN sales x ON s.matnr = x.matnr AND s.werks = x.werks
