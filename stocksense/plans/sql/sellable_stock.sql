SELECT matnr, werks, unit_measure, COALESCE(amount, 0.0) AS amount FROM stock_positions WHERE stock_type = 1
