SELECT matnr, werks, movement_date, ts_update_dlk,
       max(ts_update_dlk) OVER (PARTITION BY matnr, werks) AS pair_last_update
FROM stock_movements
