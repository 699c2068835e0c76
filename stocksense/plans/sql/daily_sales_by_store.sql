SELECT werks, CAST(timezone('Europe/Paris', movement_date) AS DATE) AS day, COALESCE(sum(amount), 0.0) AS sold, count(DISTINCT matnr) AS articles
FROM stock_movements WHERE cod_mov = '600' GROUP BY ALL
