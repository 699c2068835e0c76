SELECT matnr, werks, movement_date, cod_mov, count(*) AS copies, count(DISTINCT amount) AS amounts
FROM stock_movements GROUP BY matnr, werks, movement_date, cod_mov HAVING count(*) > 1
