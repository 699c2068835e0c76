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
t_ekpo_k AS (
  SELECT topic, "partition", "offset", "timestamp", operation, data,
         len(list_distinct(list_transform(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END))) < len(json_keys(data)) AS collide,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'ebeln') AS _k_ebeln,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'ebelp') AS _k_ebelp,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'matnr') AS _k_matnr,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'werks') AS _k_werks,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'menge') AS _k_menge,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'loekz') AS _k_loekz,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'elikz') AS _k_elikz,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'aedat') AS _k_aedat
  FROM routed WHERE rreason IS NULL AND tgt = 'supply.ekpo'),
t_ekpo_v AS (
  SELECT topic, "partition", "offset", "timestamp", operation, collide,
         _k_ebeln, _k_ebelp, _k_matnr, _k_werks, _k_menge, _k_loekz, _k_elikz, _k_aedat,
         CASE WHEN len(_k_ebeln) > 0 THEN json_extract(data, '$."' || _k_ebeln[1] || '"') END AS _v_ebeln,
         CASE WHEN len(_k_ebelp) > 0 THEN json_extract(data, '$."' || _k_ebelp[1] || '"') END AS _v_ebelp,
         CASE WHEN len(_k_matnr) > 0 THEN json_extract(data, '$."' || _k_matnr[1] || '"') END AS _v_matnr,
         CASE WHEN len(_k_werks) > 0 THEN json_extract(data, '$."' || _k_werks[1] || '"') END AS _v_werks,
         CASE WHEN len(_k_menge) > 0 THEN json_extract(data, '$."' || _k_menge[1] || '"') END AS _v_menge,
         CASE WHEN len(_k_loekz) > 0 THEN json_extract(data, '$."' || _k_loekz[1] || '"') END AS _v_loekz,
         CASE WHEN len(_k_elikz) > 0 THEN json_extract(data, '$."' || _k_elikz[1] || '"') END AS _v_elikz,
         CASE WHEN len(_k_aedat) > 0 THEN json_extract(data, '$."' || _k_aedat[1] || '"') END AS _v_aedat
  FROM t_ekpo_k),
t_ekpo AS (
  SELECT topic, "partition", "offset", "timestamp", operation, 'supply.ekpo' AS target, CASE WHEN collide THEN 'bad_type' WHEN len(_k_ebeln) = 0 OR len(_k_ebelp) = 0 OR (operation <> 'delete' AND len(_k_matnr) = 0) OR (operation <> 'delete' AND len(_k_werks) = 0) OR (operation <> 'delete' AND len(_k_menge) = 0) OR (operation <> 'delete' AND len(_k_loekz) = 0) OR (operation <> 'delete' AND len(_k_elikz) = 0) OR (operation <> 'delete' AND len(_k_aedat) = 0) THEN 'missing_column' WHEN json_type(_v_ebeln) = 'NULL' THEN 'null_key' WHEN NOT (json_type(_v_ebeln) = 'VARCHAR') THEN 'bad_type' WHEN json_type(_v_ebelp) = 'NULL' THEN 'null_key' WHEN NOT (((json_type(_v_ebelp) IN ('BIGINT', 'UBIGINT') OR (json_type(_v_ebelp) = 'DOUBLE' AND regexp_full_match(CAST(_v_ebelp AS VARCHAR), '-?[0-9]+[.]0*'))) AND TRY_CAST(CAST(_v_ebelp AS VARCHAR) AS DOUBLE) BETWEEN -2147483648 AND 2147483647)) THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_matnr) > 0 AND NOT json_type(_v_matnr) = 'NULL' AND NOT (json_type(_v_matnr) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_werks) > 0 AND NOT json_type(_v_werks) = 'NULL' AND NOT (json_type(_v_werks) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_menge) > 0 AND NOT json_type(_v_menge) = 'NULL' AND NOT (json_type(_v_menge) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_loekz) > 0 AND NOT json_type(_v_loekz) = 'NULL' AND NOT (json_type(_v_loekz) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_elikz) > 0 AND NOT json_type(_v_elikz) = 'NULL' AND NOT (json_type(_v_elikz) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_aedat) > 0 AND NOT json_type(_v_aedat) = 'NULL' AND NOT ((CASE WHEN json_type(_v_aedat) IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(_v_aedat AS BIGINT) * 1000) WHEN json_type(_v_aedat) = 'VARCHAR' AND regexp_full_match(_v_aedat->>'$', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(_v_aedat->>'$', '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'Europe/Madrid' AS TIMESTAMP) WHEN json_type(_v_aedat) = 'VARCHAR' AND regexp_full_match(_v_aedat->>'$', '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(_v_aedat->>'$', '%Y-%m-%d') AT TIME ZONE 'Europe/Madrid' AS TIMESTAMP) END IS NOT NULL)) THEN 'bad_type' END AS reason,
         CASE WHEN json_type(_v_ebeln) <> 'NULL' AND (json_type(_v_ebeln) = 'VARCHAR') THEN (_v_ebeln->>'$') END AS ebeln,
         CASE WHEN json_type(_v_ebelp) <> 'NULL' AND (((json_type(_v_ebelp) IN ('BIGINT', 'UBIGINT') OR (json_type(_v_ebelp) = 'DOUBLE' AND regexp_full_match(CAST(_v_ebelp AS VARCHAR), '-?[0-9]+[.]0*'))) AND TRY_CAST(CAST(_v_ebelp AS VARCHAR) AS DOUBLE) BETWEEN -2147483648 AND 2147483647)) THEN CAST(TRY_CAST(CAST(_v_ebelp AS VARCHAR) AS DOUBLE) AS INTEGER) END AS ebelp,
         CASE WHEN json_type(_v_matnr) <> 'NULL' AND (json_type(_v_matnr) = 'VARCHAR') THEN (_v_matnr->>'$') END AS matnr,
         CASE WHEN json_type(_v_werks) <> 'NULL' AND (json_type(_v_werks) = 'VARCHAR') THEN (_v_werks->>'$') END AS werks,
         CASE WHEN json_type(_v_menge) <> 'NULL' AND (json_type(_v_menge) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN CAST(CAST(_v_menge AS VARCHAR) AS DOUBLE) END AS menge,
         CASE WHEN json_type(_v_loekz) <> 'NULL' AND (json_type(_v_loekz) = 'VARCHAR') THEN (_v_loekz->>'$') END AS loekz,
         CASE WHEN json_type(_v_elikz) <> 'NULL' AND (json_type(_v_elikz) = 'VARCHAR') THEN (_v_elikz->>'$') END AS elikz,
         CASE WHEN json_type(_v_aedat) <> 'NULL' AND ((CASE WHEN json_type(_v_aedat) IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(_v_aedat AS BIGINT) * 1000) WHEN json_type(_v_aedat) = 'VARCHAR' AND regexp_full_match(_v_aedat->>'$', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(_v_aedat->>'$', '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'Europe/Madrid' AS TIMESTAMP) WHEN json_type(_v_aedat) = 'VARCHAR' AND regexp_full_match(_v_aedat->>'$', '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(_v_aedat->>'$', '%Y-%m-%d') AT TIME ZONE 'Europe/Madrid' AS TIMESTAMP) END IS NOT NULL)) THEN CASE WHEN json_type(_v_aedat) IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(_v_aedat AS BIGINT) * 1000) WHEN json_type(_v_aedat) = 'VARCHAR' AND regexp_full_match(_v_aedat->>'$', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(_v_aedat->>'$', '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'Europe/Madrid' AS TIMESTAMP) WHEN json_type(_v_aedat) = 'VARCHAR' AND regexp_full_match(_v_aedat->>'$', '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(_v_aedat->>'$', '%Y-%m-%d') AT TIME ZONE 'Europe/Madrid' AS TIMESTAMP) END END AS aedat
  FROM t_ekpo_v),
a_ev AS (
  SELECT *, row_number() OVER (PARTITION BY ebeln, ebelp ORDER BY topic, "partition", "offset") AS n
  FROM t_ekpo WHERE reason IS NULL),
a_walk AS (
  SELECT ebeln, ebelp, CAST(0 AS BIGINT) AS n, FALSE AS present, NULL::VARCHAR AS matnr, NULL::VARCHAR AS werks, NULL::DOUBLE AS menge, NULL::VARCHAR AS loekz, NULL::VARCHAR AS elikz, NULL::TIMESTAMP AS aedat, NULL::TIMESTAMP AS "timestamp"
  FROM (SELECT DISTINCT ebeln, ebelp FROM a_ev)
  UNION ALL
  SELECT w.ebeln, w.ebelp, e.n,
         CASE e.operation WHEN 'insert' THEN TRUE WHEN 'upsert' THEN TRUE WHEN 'update' THEN w.present ELSE FALSE END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.matnr ELSE w.matnr END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.werks ELSE w.werks END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.menge ELSE w.menge END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.loekz ELSE w.loekz END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.elikz ELSE w.elikz END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.aedat ELSE w.aedat END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.timestamp ELSE w.timestamp END
  FROM a_walk w JOIN a_ev e ON w.ebeln = e.ebeln AND w.ebelp = e.ebelp AND e.n = w.n + 1),
a_final AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ebeln, ebelp ORDER BY n DESC) AS rn FROM a_walk)
  WHERE rn = 1 AND present)
SELECT ebeln, ebelp, matnr, werks, menge, loekz, elikz, aedat FROM a_final
