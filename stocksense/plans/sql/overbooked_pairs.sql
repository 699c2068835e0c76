WITH res AS (
  SELECT matnr, werks, CAST(timezone('Europe/Paris', order_date) AS DATE) - DATE '2026-03-16' AS day_offset, SUM(COALESCE(amount, 0.0)) AS amount
  FROM customer_reservations
  WHERE order_date IS NOT NULL AND order_date >= (TIMESTAMP '2026-03-16 00:00:00' AT TIME ZONE 'Europe/Paris') AND order_date < (TIMESTAMP '2026-04-01 00:00:00' AT TIME ZONE 'Europe/Paris')
  GROUP BY ALL),
stk AS (
  SELECT matnr, werks, unit_measure, amount FROM (
    SELECT matnr, werks, unit_measure, COALESCE(amount, 0.0) AS amount,
           row_number() OVER (PARTITION BY matnr, werks ORDER BY COALESCE(amount, 0.0) DESC, unit_measure DESC NULLS LAST) AS rn
    FROM stock_positions WHERE stock_type = 1) WHERE rn = 1),
r AS (SELECT matnr, werks, sum(amount) AS reserved FROM res GROUP BY ALL)
SELECT r.matnr, r.werks, r.reserved, COALESCE(s.amount, 0.0) AS stock
FROM r LEFT JOIN stk s ON s.matnr = r.matnr AND s.werks = r.werks
WHERE r.reserved > COALESCE(s.amount, 0.0)
