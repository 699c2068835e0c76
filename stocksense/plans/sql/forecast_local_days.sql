SELECT matnr, werks, forecast_kind, date_sale, CAST(timezone('Europe/Paris', date_sale) AS DATE) AS local_day,
       CAST(CAST(timezone('Europe/Paris', date_sale) AS DATE) - DATE '2026-03-16' AS INTEGER) AS day_offset,
       date_sale = (CAST(timezone('Europe/Paris', date_sale) AS DATE)::TIMESTAMP AT TIME ZONE 'Europe/Paris') AS at_midnight
FROM forecasts
