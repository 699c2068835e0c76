WITH RECURSIVE m AS (
  SELECT topic, "partition", "offset", "timestamp", value,
         CASE WHEN json_valid(value) THEN json_type(value::JSON) = 'OBJECT' ELSE FALSE END AS is_obj
  FROM change_messages),
p0 AS (
  SELECT topic, "partition", "offset", "timestamp", is_obj,
         CASE WHEN is_obj THEN json_type(value::JSON, '$.table') END AS t_type,
         CASE WHEN is_obj THEN json_type(value::JSON, '$.event') END AS e_type,
         CASE WHEN is_obj THEN value::JSON->>'$.event' END AS e,
         CASE WHEN is_obj THEN json_type(value::JSON, '$.data') END AS d_type,
         CASE WHEN is_obj THEN value::JSON->>'$.table' END AS t,
         CASE WHEN is_obj THEN value::JSON->'$.data' END AS data
  FROM m),
parsed AS (
  SELECT topic, "partition", "offset", "timestamp", t, e, data,
         CASE WHEN NOT is_obj THEN 'not_json'
              WHEN t_type IS DISTINCT FROM 'VARCHAR' THEN 'no_table'
              WHEN e_type IS NULL OR e_type = 'NULL' THEN 'no_event'
              WHEN e_type <> 'VARCHAR' OR lower(e) NOT IN ('i', 'u', 'x', 'd') THEN 'bad_event'
              WHEN d_type IS DISTINCT FROM 'OBJECT' THEN 'no_data' END AS reason
  FROM p0),
valid AS (
  SELECT topic, "partition", "offset", "timestamp", t AS table_name,
         CASE lower(e) WHEN 'i' THEN 'insert' WHEN 'u' THEN 'upsert' WHEN 'x' THEN 'update' WHEN 'd' THEN 'delete' END AS operation,
         data, CAST(len(json_keys(data)) AS INTEGER) AS n_keys
  FROM parsed WHERE reason IS NULL),
routed AS (
  SELECT v.*, CASE WHEN target IN ('mdata.mara', 'mdata.zart_attr', 'assortment.marc', 'supply.ekpo') THEN target END AS tgt,
         CASE WHEN target IS NULL OR target NOT IN ('mdata.mara', 'mdata.zart_attr', 'assortment.marc', 'supply.ekpo')
              THEN 'unknown_table' END AS rreason
  FROM (SELECT *, CASE topic WHEN 'erp.masterdata' THEN 'mdata' WHEN 'erp.assortment' THEN 'assortment'
                             WHEN 'erp.purchasing' THEN 'supply' END || '.' || lower(table_name) AS target FROM valid) v),
t_marc_k AS (
  SELECT topic, "partition", "offset", "timestamp", operation, data,
         len(list_distinct(list_transform(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END))) < len(json_keys(data)) AS collide,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'matnr') AS _k_matnr,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'werks') AS _k_werks,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'mmsta') AS _k_mmsta,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'maabc') AS _k_maabc,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'eisbe') AS _k_eisbe,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'plifz') AS _k_plifz,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'xchar') AS _k_xchar
  FROM routed WHERE rreason IS NULL AND tgt = 'assortment.marc'),
t_marc_v AS (
  SELECT topic, "partition", "offset", "timestamp", operation, collide,
         _k_matnr, _k_werks, _k_mmsta, _k_maabc, _k_eisbe, _k_plifz, _k_xchar,
         CASE WHEN len(_k_matnr) > 0 THEN json_extract(data, '$."' || _k_matnr[1] || '"') END AS _v_matnr,
         CASE WHEN len(_k_werks) > 0 THEN json_extract(data, '$."' || _k_werks[1] || '"') END AS _v_werks,
         CASE WHEN len(_k_mmsta) > 0 THEN json_extract(data, '$."' || _k_mmsta[1] || '"') END AS _v_mmsta,
         CASE WHEN len(_k_maabc) > 0 THEN json_extract(data, '$."' || _k_maabc[1] || '"') END AS _v_maabc,
         CASE WHEN len(_k_eisbe) > 0 THEN json_extract(data, '$."' || _k_eisbe[1] || '"') END AS _v_eisbe,
         CASE WHEN len(_k_plifz) > 0 THEN json_extract(data, '$."' || _k_plifz[1] || '"') END AS _v_plifz,
         CASE WHEN len(_k_xchar) > 0 THEN json_extract(data, '$."' || _k_xchar[1] || '"') END AS _v_xchar
  FROM t_marc_k),
t_marc AS (
  SELECT topic, "partition", "offset", "timestamp", operation, 'assortment.marc' AS target, CASE WHEN collide THEN 'bad_type' WHEN len(_k_matnr) = 0 OR len(_k_werks) = 0 OR (operation <> 'delete' AND len(_k_mmsta) = 0) OR (operation <> 'delete' AND len(_k_maabc) = 0) OR (operation <> 'delete' AND len(_k_eisbe) = 0) OR (operation <> 'delete' AND len(_k_plifz) = 0) OR (operation <> 'delete' AND len(_k_xchar) = 0) THEN 'missing_column' WHEN json_type(_v_matnr) = 'NULL' THEN 'null_key' WHEN NOT (json_type(_v_matnr) = 'VARCHAR') THEN 'bad_type' WHEN json_type(_v_werks) = 'NULL' THEN 'null_key' WHEN NOT (json_type(_v_werks) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_mmsta) > 0 AND NOT json_type(_v_mmsta) = 'NULL' AND NOT (json_type(_v_mmsta) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_maabc) > 0 AND NOT json_type(_v_maabc) = 'NULL' AND NOT (json_type(_v_maabc) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_eisbe) > 0 AND NOT json_type(_v_eisbe) = 'NULL' AND NOT (json_type(_v_eisbe) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_plifz) > 0 AND NOT json_type(_v_plifz) = 'NULL' AND NOT (((json_type(_v_plifz) IN ('BIGINT', 'UBIGINT') OR (json_type(_v_plifz) = 'DOUBLE' AND regexp_full_match(CAST(_v_plifz AS VARCHAR), '-?[0-9]+[.]0*'))) AND TRY_CAST(CAST(_v_plifz AS VARCHAR) AS DOUBLE) BETWEEN -2147483648 AND 2147483647)) THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_xchar) > 0 AND NOT json_type(_v_xchar) = 'NULL' AND NOT (json_type(_v_xchar) = 'BOOLEAN') THEN 'bad_type' END AS reason,
         CASE WHEN json_type(_v_matnr) <> 'NULL' AND (json_type(_v_matnr) = 'VARCHAR') THEN (_v_matnr->>'$') END AS matnr,
         CASE WHEN json_type(_v_werks) <> 'NULL' AND (json_type(_v_werks) = 'VARCHAR') THEN (_v_werks->>'$') END AS werks,
         CASE WHEN json_type(_v_mmsta) <> 'NULL' AND (json_type(_v_mmsta) = 'VARCHAR') THEN (_v_mmsta->>'$') END AS mmsta,
         CASE WHEN json_type(_v_maabc) <> 'NULL' AND (json_type(_v_maabc) = 'VARCHAR') THEN (_v_maabc->>'$') END AS maabc,
         CASE WHEN json_type(_v_eisbe) <> 'NULL' AND (json_type(_v_eisbe) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN CAST(CAST(_v_eisbe AS VARCHAR) AS DOUBLE) END AS eisbe,
         CASE WHEN json_type(_v_plifz) <> 'NULL' AND (((json_type(_v_plifz) IN ('BIGINT', 'UBIGINT') OR (json_type(_v_plifz) = 'DOUBLE' AND regexp_full_match(CAST(_v_plifz AS VARCHAR), '-?[0-9]+[.]0*'))) AND TRY_CAST(CAST(_v_plifz AS VARCHAR) AS DOUBLE) BETWEEN -2147483648 AND 2147483647)) THEN CAST(TRY_CAST(CAST(_v_plifz AS VARCHAR) AS DOUBLE) AS INTEGER) END AS plifz,
         CASE WHEN json_type(_v_xchar) <> 'NULL' AND (json_type(_v_xchar) = 'BOOLEAN') THEN CAST(CAST(_v_xchar AS VARCHAR) AS BOOLEAN) END AS xchar
  FROM t_marc_v),
a_ev AS (
  SELECT *, row_number() OVER (PARTITION BY matnr, werks ORDER BY topic, "partition", "offset") AS n
  FROM t_marc WHERE reason IS NULL),
a_walk AS (
  SELECT matnr, werks, CAST(0 AS BIGINT) AS n, FALSE AS present, NULL::VARCHAR AS mmsta, NULL::VARCHAR AS maabc, NULL::DOUBLE AS eisbe, NULL::INTEGER AS plifz, NULL::BOOLEAN AS xchar, NULL::TIMESTAMP AS "timestamp"
  FROM (SELECT DISTINCT matnr, werks FROM a_ev)
  UNION ALL
  SELECT w.matnr, w.werks, e.n,
         CASE e.operation WHEN 'insert' THEN TRUE WHEN 'upsert' THEN TRUE WHEN 'update' THEN w.present ELSE FALSE END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.mmsta ELSE w.mmsta END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.maabc ELSE w.maabc END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.eisbe ELSE w.eisbe END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.plifz ELSE w.plifz END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.xchar ELSE w.xchar END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.timestamp ELSE w.timestamp END
  FROM a_walk w JOIN a_ev e ON w.matnr = e.matnr AND w.werks = e.werks AND e.n = w.n + 1),
a_final AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY matnr, werks ORDER BY n DESC) AS rn FROM a_walk)
  WHERE rn = 1 AND present)
SELECT matnr, werks, mmsta, maabc, eisbe, plifz, xchar, "timestamp" AS date_write_event FROM a_final
