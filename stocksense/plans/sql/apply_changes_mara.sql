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
t_mara_k AS (
  SELECT topic, "partition", "offset", "timestamp", operation, data,
         len(list_distinct(list_transform(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END))) < len(json_keys(data)) AS collide,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'matnr') AS _k_matnr,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'meins') AS _k_meins,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'mtart') AS _k_mtart,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'brgew') AS _k_brgew,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'ntgew') AS _k_ntgew,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'stk_units') AS _k_stk_units,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'xchpf') AS _k_xchpf,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'laeda') AS _k_laeda,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'bic_zseason') AS _k_bic_zseason
  FROM routed WHERE rreason IS NULL AND tgt = 'mdata.mara'),
t_mara_v AS (
  SELECT topic, "partition", "offset", "timestamp", operation, collide,
         _k_matnr, _k_meins, _k_mtart, _k_brgew, _k_ntgew, _k_stk_units, _k_xchpf, _k_laeda, _k_bic_zseason,
         CASE WHEN len(_k_matnr) > 0 THEN json_extract(data, '$."' || _k_matnr[1] || '"') END AS _v_matnr,
         CASE WHEN len(_k_meins) > 0 THEN json_extract(data, '$."' || _k_meins[1] || '"') END AS _v_meins,
         CASE WHEN len(_k_mtart) > 0 THEN json_extract(data, '$."' || _k_mtart[1] || '"') END AS _v_mtart,
         CASE WHEN len(_k_brgew) > 0 THEN json_extract(data, '$."' || _k_brgew[1] || '"') END AS _v_brgew,
         CASE WHEN len(_k_ntgew) > 0 THEN json_extract(data, '$."' || _k_ntgew[1] || '"') END AS _v_ntgew,
         CASE WHEN len(_k_stk_units) > 0 THEN json_extract(data, '$."' || _k_stk_units[1] || '"') END AS _v_stk_units,
         CASE WHEN len(_k_xchpf) > 0 THEN json_extract(data, '$."' || _k_xchpf[1] || '"') END AS _v_xchpf,
         CASE WHEN len(_k_laeda) > 0 THEN json_extract(data, '$."' || _k_laeda[1] || '"') END AS _v_laeda,
         CASE WHEN len(_k_bic_zseason) > 0 THEN json_extract(data, '$."' || _k_bic_zseason[1] || '"') END AS _v_bic_zseason
  FROM t_mara_k),
t_mara AS (
  SELECT topic, "partition", "offset", "timestamp", operation, 'mdata.mara' AS target, CASE WHEN collide THEN 'bad_type' WHEN len(_k_matnr) = 0 OR (operation <> 'delete' AND len(_k_meins) = 0) OR (operation <> 'delete' AND len(_k_mtart) = 0) OR (operation <> 'delete' AND len(_k_brgew) = 0) OR (operation <> 'delete' AND len(_k_ntgew) = 0) OR (operation <> 'delete' AND len(_k_stk_units) = 0) OR (operation <> 'delete' AND len(_k_xchpf) = 0) OR (operation <> 'delete' AND len(_k_laeda) = 0) OR (operation <> 'delete' AND len(_k_bic_zseason) = 0) THEN 'missing_column' WHEN json_type(_v_matnr) = 'NULL' THEN 'null_key' WHEN NOT (json_type(_v_matnr) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_meins) > 0 AND NOT json_type(_v_meins) = 'NULL' AND NOT (json_type(_v_meins) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_mtart) > 0 AND NOT json_type(_v_mtart) = 'NULL' AND NOT (json_type(_v_mtart) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_brgew) > 0 AND NOT json_type(_v_brgew) = 'NULL' AND NOT (json_type(_v_brgew) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_ntgew) > 0 AND NOT json_type(_v_ntgew) = 'NULL' AND NOT (json_type(_v_ntgew) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_stk_units) > 0 AND NOT json_type(_v_stk_units) = 'NULL' AND NOT (((json_type(_v_stk_units) IN ('BIGINT', 'UBIGINT') OR (json_type(_v_stk_units) = 'DOUBLE' AND regexp_full_match(CAST(_v_stk_units AS VARCHAR), '-?[0-9]+[.]0*'))) AND TRY_CAST(TRY_CAST(CAST(_v_stk_units AS VARCHAR) AS DOUBLE) AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807 AND TRY_CAST(CAST(_v_stk_units AS VARCHAR) AS BIGINT) IS NOT NULL)) THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_xchpf) > 0 AND NOT json_type(_v_xchpf) = 'NULL' AND NOT (json_type(_v_xchpf) = 'BOOLEAN') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_laeda) > 0 AND NOT json_type(_v_laeda) = 'NULL' AND NOT ((CASE WHEN json_type(_v_laeda) IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(_v_laeda AS BIGINT) * 1000) WHEN json_type(_v_laeda) = 'VARCHAR' AND regexp_full_match(_v_laeda->>'$', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(_v_laeda->>'$', '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'Europe/Madrid' AS TIMESTAMP) WHEN json_type(_v_laeda) = 'VARCHAR' AND regexp_full_match(_v_laeda->>'$', '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(_v_laeda->>'$', '%Y-%m-%d') AT TIME ZONE 'Europe/Madrid' AS TIMESTAMP) END IS NOT NULL)) THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_bic_zseason) > 0 AND NOT json_type(_v_bic_zseason) = 'NULL' AND NOT (json_type(_v_bic_zseason) = 'VARCHAR') THEN 'bad_type' END AS reason,
         CASE WHEN json_type(_v_matnr) <> 'NULL' AND (json_type(_v_matnr) = 'VARCHAR') THEN (_v_matnr->>'$') END AS matnr,
         CASE WHEN json_type(_v_meins) <> 'NULL' AND (json_type(_v_meins) = 'VARCHAR') THEN (_v_meins->>'$') END AS meins,
         CASE WHEN json_type(_v_mtart) <> 'NULL' AND (json_type(_v_mtart) = 'VARCHAR') THEN (_v_mtart->>'$') END AS mtart,
         CASE WHEN json_type(_v_brgew) <> 'NULL' AND (json_type(_v_brgew) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN CAST(CAST(_v_brgew AS VARCHAR) AS DOUBLE) END AS brgew,
         CASE WHEN json_type(_v_ntgew) <> 'NULL' AND (json_type(_v_ntgew) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN CAST(CAST(_v_ntgew AS VARCHAR) AS DOUBLE) END AS ntgew,
         CASE WHEN json_type(_v_stk_units) <> 'NULL' AND (((json_type(_v_stk_units) IN ('BIGINT', 'UBIGINT') OR (json_type(_v_stk_units) = 'DOUBLE' AND regexp_full_match(CAST(_v_stk_units AS VARCHAR), '-?[0-9]+[.]0*'))) AND TRY_CAST(TRY_CAST(CAST(_v_stk_units AS VARCHAR) AS DOUBLE) AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807 AND TRY_CAST(CAST(_v_stk_units AS VARCHAR) AS BIGINT) IS NOT NULL)) THEN TRY_CAST(CAST(_v_stk_units AS VARCHAR) AS BIGINT) END AS stk_units,
         CASE WHEN json_type(_v_xchpf) <> 'NULL' AND (json_type(_v_xchpf) = 'BOOLEAN') THEN CAST(CAST(_v_xchpf AS VARCHAR) AS BOOLEAN) END AS xchpf,
         CASE WHEN json_type(_v_laeda) <> 'NULL' AND ((CASE WHEN json_type(_v_laeda) IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(_v_laeda AS BIGINT) * 1000) WHEN json_type(_v_laeda) = 'VARCHAR' AND regexp_full_match(_v_laeda->>'$', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(_v_laeda->>'$', '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'Europe/Madrid' AS TIMESTAMP) WHEN json_type(_v_laeda) = 'VARCHAR' AND regexp_full_match(_v_laeda->>'$', '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(_v_laeda->>'$', '%Y-%m-%d') AT TIME ZONE 'Europe/Madrid' AS TIMESTAMP) END IS NOT NULL)) THEN CASE WHEN json_type(_v_laeda) IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(_v_laeda AS BIGINT) * 1000) WHEN json_type(_v_laeda) = 'VARCHAR' AND regexp_full_match(_v_laeda->>'$', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(_v_laeda->>'$', '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'Europe/Madrid' AS TIMESTAMP) WHEN json_type(_v_laeda) = 'VARCHAR' AND regexp_full_match(_v_laeda->>'$', '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(_v_laeda->>'$', '%Y-%m-%d') AT TIME ZONE 'Europe/Madrid' AS TIMESTAMP) END END AS laeda,
         CASE WHEN json_type(_v_bic_zseason) <> 'NULL' AND (json_type(_v_bic_zseason) = 'VARCHAR') THEN (_v_bic_zseason->>'$') END AS bic_zseason
  FROM t_mara_v),
a_ev AS (
  SELECT *, row_number() OVER (PARTITION BY matnr ORDER BY topic, "partition", "offset") AS n
  FROM t_mara WHERE reason IS NULL),
a_walk AS (
  SELECT matnr, CAST(0 AS BIGINT) AS n, FALSE AS present, NULL::VARCHAR AS meins, NULL::VARCHAR AS mtart, NULL::DOUBLE AS brgew, NULL::DOUBLE AS ntgew, NULL::BIGINT AS stk_units, NULL::BOOLEAN AS xchpf, NULL::TIMESTAMP AS laeda, NULL::VARCHAR AS bic_zseason, NULL::TIMESTAMP AS "timestamp"
  FROM (SELECT DISTINCT matnr FROM a_ev)
  UNION ALL
  SELECT w.matnr, e.n,
         CASE e.operation WHEN 'insert' THEN TRUE WHEN 'upsert' THEN TRUE WHEN 'update' THEN w.present ELSE FALSE END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.meins ELSE w.meins END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.mtart ELSE w.mtart END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.brgew ELSE w.brgew END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.ntgew ELSE w.ntgew END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.stk_units ELSE w.stk_units END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.xchpf ELSE w.xchpf END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.laeda ELSE w.laeda END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.bic_zseason ELSE w.bic_zseason END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.timestamp ELSE w.timestamp END
  FROM a_walk w JOIN a_ev e ON w.matnr = e.matnr AND e.n = w.n + 1),
a_final AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY matnr ORDER BY n DESC) AS rn FROM a_walk)
  WHERE rn = 1 AND present)
SELECT matnr, meins, mtart, brgew, ntgew, stk_units, xchpf, laeda, bic_zseason FROM a_final
