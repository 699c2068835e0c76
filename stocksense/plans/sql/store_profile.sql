WITH prof AS (
  SELECT werks, bool_and(COALESCE(type_store, TRUE)) AS is_open,
         bool_or(COALESCE(list_has_any(capacity_ids, [5, 6, 7, 8, 9]), FALSE)) AS is_pp
  FROM stores GROUP BY werks)
SELECT * FROM prof
