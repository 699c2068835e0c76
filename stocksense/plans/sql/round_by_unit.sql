SELECT matnr, werks, stock_type, CASE WHEN COALESCE(unit_measure, 'EA') = 'EA' THEN greatest(0.0, floor(amount)::DOUBLE) ELSE greatest(0.0, ceil((amount)::VARCHAR::DECIMAL(38,18) * 1000 - 0.5)::DOUBLE / 1000) END AS rounded
FROM stock_positions WHERE amount IS NOT NULL
