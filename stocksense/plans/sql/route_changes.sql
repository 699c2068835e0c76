WITH m AS (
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
                             WHEN 'erp.purchasing' THEN 'supply' END || '.' || lower(table_name) AS target FROM valid) v)
SELECT topic, "partition", "offset", tgt AS target, rreason AS reason FROM routed
