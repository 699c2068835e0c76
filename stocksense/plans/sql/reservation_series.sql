WITH res AS (
  SELECT matnr, werks, CAST(timezone('Europe/Paris', order_date) AS DATE) - DATE '2026-03-16' AS day_offset, SUM(COALESCE(amount, 0.0)) AS amount
  FROM customer_reservations
  WHERE order_date IS NOT NULL AND order_date >= (TIMESTAMP '2026-03-16 00:00:00' AT TIME ZONE 'Europe/Paris') AND order_date < (TIMESTAMP '2026-04-01 00:00:00' AT TIME ZONE 'Europe/Paris')
  GROUP BY ALL),
pairs AS (SELECT DISTINCT matnr, werks FROM res)
SELECT p.matnr, p.werks, CAST(k.k AS INTEGER) AS day_offset, COALESCE(r.amount, 0.0) AS amount
FROM pairs p CROSS JOIN range(0, 16) k(k)
LEFT JOIN res r ON r.matnr = p.matnr AND r.werks = p.werks AND r.day_offset = k.k
