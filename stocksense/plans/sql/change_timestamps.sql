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
t AS (SELECT topic, "partition", "offset", json_extract(data, '$."' || list_filter(json_keys(data), lambda k: lower(k) IN ('laeda', 'aedat'))[1] || '"') AS v
      FROM valid WHERE len(list_filter(json_keys(data), lambda k: lower(k) IN ('laeda', 'aedat'))) > 0)
SELECT topic, "partition", "offset", CAST(v AS VARCHAR) AS raw, CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(v AS BIGINT) * 1000) WHEN json_type(v) = 'VARCHAR' AND regexp_full_match(v->>'$', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(v->>'$', '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'Europe/Madrid' AS TIMESTAMP) WHEN json_type(v) = 'VARCHAR' AND regexp_full_match(v->>'$', '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v->>'$', '%Y-%m-%d') AT TIME ZONE 'Europe/Madrid' AS TIMESTAMP) END AS ts,
       json_type(v) = 'NULL' OR CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(v AS BIGINT) * 1000) WHEN json_type(v) = 'VARCHAR' AND regexp_full_match(v->>'$', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(v->>'$', '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'Europe/Madrid' AS TIMESTAMP) WHEN json_type(v) = 'VARCHAR' AND regexp_full_match(v->>'$', '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v->>'$', '%Y-%m-%d') AT TIME ZONE 'Europe/Madrid' AS TIMESTAMP) END IS NOT NULL AS ok
FROM t
