SELECT matnr, werks, rotation,
       CASE lower(rotation) WHEN 'a+' THEN 20.0 WHEN 'a' THEN 40.0 WHEN 'b' THEN 60.0 WHEN 'c' THEN 80.0 ELSE 60.0 END AS rotation_pct
FROM assortment
