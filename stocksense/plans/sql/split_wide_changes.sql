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
t_z1_k AS (
  SELECT topic, "partition", "offset", "timestamp", operation, data,
         len(list_distinct(list_transform(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END))) < len(json_keys(data)) AS collide,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'matnr') AS _k_matnr,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a001') AS _k_a001,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a002') AS _k_a002,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a003') AS _k_a003,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a004') AS _k_a004,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a005') AS _k_a005,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a006') AS _k_a006,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a007') AS _k_a007,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a008') AS _k_a008,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a009') AS _k_a009,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a010') AS _k_a010,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a011') AS _k_a011,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a012') AS _k_a012,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a013') AS _k_a013,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a014') AS _k_a014,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a015') AS _k_a015,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a016') AS _k_a016,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a017') AS _k_a017,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a018') AS _k_a018,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a019') AS _k_a019,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a020') AS _k_a020,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a021') AS _k_a021,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a022') AS _k_a022,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a023') AS _k_a023,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a024') AS _k_a024,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a025') AS _k_a025,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a026') AS _k_a026,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a027') AS _k_a027,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a028') AS _k_a028,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a029') AS _k_a029,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a030') AS _k_a030,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a031') AS _k_a031,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a032') AS _k_a032,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a033') AS _k_a033,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a034') AS _k_a034,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a035') AS _k_a035,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a036') AS _k_a036,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a037') AS _k_a037,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a038') AS _k_a038,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a039') AS _k_a039,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a040') AS _k_a040,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a041') AS _k_a041,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a042') AS _k_a042,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a043') AS _k_a043,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a044') AS _k_a044,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a045') AS _k_a045,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a046') AS _k_a046,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a047') AS _k_a047,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a048') AS _k_a048,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a049') AS _k_a049,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a050') AS _k_a050,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a051') AS _k_a051,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a052') AS _k_a052,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a053') AS _k_a053,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a054') AS _k_a054,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a055') AS _k_a055,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a056') AS _k_a056,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a057') AS _k_a057,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a058') AS _k_a058,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a059') AS _k_a059,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a060') AS _k_a060,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a061') AS _k_a061,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a062') AS _k_a062,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a063') AS _k_a063,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a064') AS _k_a064,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a065') AS _k_a065,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a066') AS _k_a066,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a067') AS _k_a067,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a068') AS _k_a068,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a069') AS _k_a069,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a070') AS _k_a070,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a071') AS _k_a071,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a072') AS _k_a072,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a073') AS _k_a073,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a074') AS _k_a074,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a075') AS _k_a075,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a076') AS _k_a076,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a077') AS _k_a077,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a078') AS _k_a078,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a079') AS _k_a079,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a080') AS _k_a080,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a081') AS _k_a081,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a082') AS _k_a082,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a083') AS _k_a083,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a084') AS _k_a084,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a085') AS _k_a085,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a086') AS _k_a086,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a087') AS _k_a087,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a088') AS _k_a088,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a089') AS _k_a089,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a090') AS _k_a090,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a091') AS _k_a091,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a092') AS _k_a092,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a093') AS _k_a093,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a094') AS _k_a094,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a095') AS _k_a095,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a096') AS _k_a096,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a097') AS _k_a097,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a098') AS _k_a098,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a099') AS _k_a099,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a100') AS _k_a100,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a101') AS _k_a101,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a102') AS _k_a102,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a103') AS _k_a103,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a104') AS _k_a104,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a105') AS _k_a105,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a106') AS _k_a106,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a107') AS _k_a107,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a108') AS _k_a108,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a109') AS _k_a109,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a110') AS _k_a110,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a111') AS _k_a111,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a112') AS _k_a112,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a113') AS _k_a113,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a114') AS _k_a114,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a115') AS _k_a115,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a116') AS _k_a116,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a117') AS _k_a117,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a118') AS _k_a118,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a119') AS _k_a119,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a120') AS _k_a120,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a121') AS _k_a121,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a122') AS _k_a122,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a123') AS _k_a123,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a124') AS _k_a124,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a125') AS _k_a125,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a126') AS _k_a126,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a127') AS _k_a127,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a128') AS _k_a128,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a129') AS _k_a129,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a130') AS _k_a130,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a131') AS _k_a131,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a132') AS _k_a132,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a133') AS _k_a133,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a134') AS _k_a134,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a135') AS _k_a135,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a136') AS _k_a136,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a137') AS _k_a137,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a138') AS _k_a138,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a139') AS _k_a139,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a140') AS _k_a140,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a141') AS _k_a141,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a142') AS _k_a142,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a143') AS _k_a143,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a144') AS _k_a144,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a145') AS _k_a145,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a146') AS _k_a146,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a147') AS _k_a147,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a148') AS _k_a148,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a149') AS _k_a149,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a150') AS _k_a150
  FROM routed WHERE rreason IS NULL AND tgt = 'mdata.zart_attr'),
t_z1_v AS (
  SELECT topic, "partition", "offset", "timestamp", operation, collide,
         _k_matnr, _k_a001, _k_a002, _k_a003, _k_a004, _k_a005, _k_a006, _k_a007, _k_a008, _k_a009, _k_a010, _k_a011, _k_a012, _k_a013, _k_a014, _k_a015, _k_a016, _k_a017, _k_a018, _k_a019, _k_a020, _k_a021, _k_a022, _k_a023, _k_a024, _k_a025, _k_a026, _k_a027, _k_a028, _k_a029, _k_a030, _k_a031, _k_a032, _k_a033, _k_a034, _k_a035, _k_a036, _k_a037, _k_a038, _k_a039, _k_a040, _k_a041, _k_a042, _k_a043, _k_a044, _k_a045, _k_a046, _k_a047, _k_a048, _k_a049, _k_a050, _k_a051, _k_a052, _k_a053, _k_a054, _k_a055, _k_a056, _k_a057, _k_a058, _k_a059, _k_a060, _k_a061, _k_a062, _k_a063, _k_a064, _k_a065, _k_a066, _k_a067, _k_a068, _k_a069, _k_a070, _k_a071, _k_a072, _k_a073, _k_a074, _k_a075, _k_a076, _k_a077, _k_a078, _k_a079, _k_a080, _k_a081, _k_a082, _k_a083, _k_a084, _k_a085, _k_a086, _k_a087, _k_a088, _k_a089, _k_a090, _k_a091, _k_a092, _k_a093, _k_a094, _k_a095, _k_a096, _k_a097, _k_a098, _k_a099, _k_a100, _k_a101, _k_a102, _k_a103, _k_a104, _k_a105, _k_a106, _k_a107, _k_a108, _k_a109, _k_a110, _k_a111, _k_a112, _k_a113, _k_a114, _k_a115, _k_a116, _k_a117, _k_a118, _k_a119, _k_a120, _k_a121, _k_a122, _k_a123, _k_a124, _k_a125, _k_a126, _k_a127, _k_a128, _k_a129, _k_a130, _k_a131, _k_a132, _k_a133, _k_a134, _k_a135, _k_a136, _k_a137, _k_a138, _k_a139, _k_a140, _k_a141, _k_a142, _k_a143, _k_a144, _k_a145, _k_a146, _k_a147, _k_a148, _k_a149, _k_a150,
         CASE WHEN len(_k_matnr) > 0 THEN json_extract(data, '$."' || _k_matnr[1] || '"') END AS _v_matnr,
         CASE WHEN len(_k_a001) > 0 THEN json_extract(data, '$."' || _k_a001[1] || '"') END AS _v_a001,
         CASE WHEN len(_k_a002) > 0 THEN json_extract(data, '$."' || _k_a002[1] || '"') END AS _v_a002,
         CASE WHEN len(_k_a003) > 0 THEN json_extract(data, '$."' || _k_a003[1] || '"') END AS _v_a003,
         CASE WHEN len(_k_a004) > 0 THEN json_extract(data, '$."' || _k_a004[1] || '"') END AS _v_a004,
         CASE WHEN len(_k_a005) > 0 THEN json_extract(data, '$."' || _k_a005[1] || '"') END AS _v_a005,
         CASE WHEN len(_k_a006) > 0 THEN json_extract(data, '$."' || _k_a006[1] || '"') END AS _v_a006,
         CASE WHEN len(_k_a007) > 0 THEN json_extract(data, '$."' || _k_a007[1] || '"') END AS _v_a007,
         CASE WHEN len(_k_a008) > 0 THEN json_extract(data, '$."' || _k_a008[1] || '"') END AS _v_a008,
         CASE WHEN len(_k_a009) > 0 THEN json_extract(data, '$."' || _k_a009[1] || '"') END AS _v_a009,
         CASE WHEN len(_k_a010) > 0 THEN json_extract(data, '$."' || _k_a010[1] || '"') END AS _v_a010,
         CASE WHEN len(_k_a011) > 0 THEN json_extract(data, '$."' || _k_a011[1] || '"') END AS _v_a011,
         CASE WHEN len(_k_a012) > 0 THEN json_extract(data, '$."' || _k_a012[1] || '"') END AS _v_a012,
         CASE WHEN len(_k_a013) > 0 THEN json_extract(data, '$."' || _k_a013[1] || '"') END AS _v_a013,
         CASE WHEN len(_k_a014) > 0 THEN json_extract(data, '$."' || _k_a014[1] || '"') END AS _v_a014,
         CASE WHEN len(_k_a015) > 0 THEN json_extract(data, '$."' || _k_a015[1] || '"') END AS _v_a015,
         CASE WHEN len(_k_a016) > 0 THEN json_extract(data, '$."' || _k_a016[1] || '"') END AS _v_a016,
         CASE WHEN len(_k_a017) > 0 THEN json_extract(data, '$."' || _k_a017[1] || '"') END AS _v_a017,
         CASE WHEN len(_k_a018) > 0 THEN json_extract(data, '$."' || _k_a018[1] || '"') END AS _v_a018,
         CASE WHEN len(_k_a019) > 0 THEN json_extract(data, '$."' || _k_a019[1] || '"') END AS _v_a019,
         CASE WHEN len(_k_a020) > 0 THEN json_extract(data, '$."' || _k_a020[1] || '"') END AS _v_a020,
         CASE WHEN len(_k_a021) > 0 THEN json_extract(data, '$."' || _k_a021[1] || '"') END AS _v_a021,
         CASE WHEN len(_k_a022) > 0 THEN json_extract(data, '$."' || _k_a022[1] || '"') END AS _v_a022,
         CASE WHEN len(_k_a023) > 0 THEN json_extract(data, '$."' || _k_a023[1] || '"') END AS _v_a023,
         CASE WHEN len(_k_a024) > 0 THEN json_extract(data, '$."' || _k_a024[1] || '"') END AS _v_a024,
         CASE WHEN len(_k_a025) > 0 THEN json_extract(data, '$."' || _k_a025[1] || '"') END AS _v_a025,
         CASE WHEN len(_k_a026) > 0 THEN json_extract(data, '$."' || _k_a026[1] || '"') END AS _v_a026,
         CASE WHEN len(_k_a027) > 0 THEN json_extract(data, '$."' || _k_a027[1] || '"') END AS _v_a027,
         CASE WHEN len(_k_a028) > 0 THEN json_extract(data, '$."' || _k_a028[1] || '"') END AS _v_a028,
         CASE WHEN len(_k_a029) > 0 THEN json_extract(data, '$."' || _k_a029[1] || '"') END AS _v_a029,
         CASE WHEN len(_k_a030) > 0 THEN json_extract(data, '$."' || _k_a030[1] || '"') END AS _v_a030,
         CASE WHEN len(_k_a031) > 0 THEN json_extract(data, '$."' || _k_a031[1] || '"') END AS _v_a031,
         CASE WHEN len(_k_a032) > 0 THEN json_extract(data, '$."' || _k_a032[1] || '"') END AS _v_a032,
         CASE WHEN len(_k_a033) > 0 THEN json_extract(data, '$."' || _k_a033[1] || '"') END AS _v_a033,
         CASE WHEN len(_k_a034) > 0 THEN json_extract(data, '$."' || _k_a034[1] || '"') END AS _v_a034,
         CASE WHEN len(_k_a035) > 0 THEN json_extract(data, '$."' || _k_a035[1] || '"') END AS _v_a035,
         CASE WHEN len(_k_a036) > 0 THEN json_extract(data, '$."' || _k_a036[1] || '"') END AS _v_a036,
         CASE WHEN len(_k_a037) > 0 THEN json_extract(data, '$."' || _k_a037[1] || '"') END AS _v_a037,
         CASE WHEN len(_k_a038) > 0 THEN json_extract(data, '$."' || _k_a038[1] || '"') END AS _v_a038,
         CASE WHEN len(_k_a039) > 0 THEN json_extract(data, '$."' || _k_a039[1] || '"') END AS _v_a039,
         CASE WHEN len(_k_a040) > 0 THEN json_extract(data, '$."' || _k_a040[1] || '"') END AS _v_a040,
         CASE WHEN len(_k_a041) > 0 THEN json_extract(data, '$."' || _k_a041[1] || '"') END AS _v_a041,
         CASE WHEN len(_k_a042) > 0 THEN json_extract(data, '$."' || _k_a042[1] || '"') END AS _v_a042,
         CASE WHEN len(_k_a043) > 0 THEN json_extract(data, '$."' || _k_a043[1] || '"') END AS _v_a043,
         CASE WHEN len(_k_a044) > 0 THEN json_extract(data, '$."' || _k_a044[1] || '"') END AS _v_a044,
         CASE WHEN len(_k_a045) > 0 THEN json_extract(data, '$."' || _k_a045[1] || '"') END AS _v_a045,
         CASE WHEN len(_k_a046) > 0 THEN json_extract(data, '$."' || _k_a046[1] || '"') END AS _v_a046,
         CASE WHEN len(_k_a047) > 0 THEN json_extract(data, '$."' || _k_a047[1] || '"') END AS _v_a047,
         CASE WHEN len(_k_a048) > 0 THEN json_extract(data, '$."' || _k_a048[1] || '"') END AS _v_a048,
         CASE WHEN len(_k_a049) > 0 THEN json_extract(data, '$."' || _k_a049[1] || '"') END AS _v_a049,
         CASE WHEN len(_k_a050) > 0 THEN json_extract(data, '$."' || _k_a050[1] || '"') END AS _v_a050,
         CASE WHEN len(_k_a051) > 0 THEN json_extract(data, '$."' || _k_a051[1] || '"') END AS _v_a051,
         CASE WHEN len(_k_a052) > 0 THEN json_extract(data, '$."' || _k_a052[1] || '"') END AS _v_a052,
         CASE WHEN len(_k_a053) > 0 THEN json_extract(data, '$."' || _k_a053[1] || '"') END AS _v_a053,
         CASE WHEN len(_k_a054) > 0 THEN json_extract(data, '$."' || _k_a054[1] || '"') END AS _v_a054,
         CASE WHEN len(_k_a055) > 0 THEN json_extract(data, '$."' || _k_a055[1] || '"') END AS _v_a055,
         CASE WHEN len(_k_a056) > 0 THEN json_extract(data, '$."' || _k_a056[1] || '"') END AS _v_a056,
         CASE WHEN len(_k_a057) > 0 THEN json_extract(data, '$."' || _k_a057[1] || '"') END AS _v_a057,
         CASE WHEN len(_k_a058) > 0 THEN json_extract(data, '$."' || _k_a058[1] || '"') END AS _v_a058,
         CASE WHEN len(_k_a059) > 0 THEN json_extract(data, '$."' || _k_a059[1] || '"') END AS _v_a059,
         CASE WHEN len(_k_a060) > 0 THEN json_extract(data, '$."' || _k_a060[1] || '"') END AS _v_a060,
         CASE WHEN len(_k_a061) > 0 THEN json_extract(data, '$."' || _k_a061[1] || '"') END AS _v_a061,
         CASE WHEN len(_k_a062) > 0 THEN json_extract(data, '$."' || _k_a062[1] || '"') END AS _v_a062,
         CASE WHEN len(_k_a063) > 0 THEN json_extract(data, '$."' || _k_a063[1] || '"') END AS _v_a063,
         CASE WHEN len(_k_a064) > 0 THEN json_extract(data, '$."' || _k_a064[1] || '"') END AS _v_a064,
         CASE WHEN len(_k_a065) > 0 THEN json_extract(data, '$."' || _k_a065[1] || '"') END AS _v_a065,
         CASE WHEN len(_k_a066) > 0 THEN json_extract(data, '$."' || _k_a066[1] || '"') END AS _v_a066,
         CASE WHEN len(_k_a067) > 0 THEN json_extract(data, '$."' || _k_a067[1] || '"') END AS _v_a067,
         CASE WHEN len(_k_a068) > 0 THEN json_extract(data, '$."' || _k_a068[1] || '"') END AS _v_a068,
         CASE WHEN len(_k_a069) > 0 THEN json_extract(data, '$."' || _k_a069[1] || '"') END AS _v_a069,
         CASE WHEN len(_k_a070) > 0 THEN json_extract(data, '$."' || _k_a070[1] || '"') END AS _v_a070,
         CASE WHEN len(_k_a071) > 0 THEN json_extract(data, '$."' || _k_a071[1] || '"') END AS _v_a071,
         CASE WHEN len(_k_a072) > 0 THEN json_extract(data, '$."' || _k_a072[1] || '"') END AS _v_a072,
         CASE WHEN len(_k_a073) > 0 THEN json_extract(data, '$."' || _k_a073[1] || '"') END AS _v_a073,
         CASE WHEN len(_k_a074) > 0 THEN json_extract(data, '$."' || _k_a074[1] || '"') END AS _v_a074,
         CASE WHEN len(_k_a075) > 0 THEN json_extract(data, '$."' || _k_a075[1] || '"') END AS _v_a075,
         CASE WHEN len(_k_a076) > 0 THEN json_extract(data, '$."' || _k_a076[1] || '"') END AS _v_a076,
         CASE WHEN len(_k_a077) > 0 THEN json_extract(data, '$."' || _k_a077[1] || '"') END AS _v_a077,
         CASE WHEN len(_k_a078) > 0 THEN json_extract(data, '$."' || _k_a078[1] || '"') END AS _v_a078,
         CASE WHEN len(_k_a079) > 0 THEN json_extract(data, '$."' || _k_a079[1] || '"') END AS _v_a079,
         CASE WHEN len(_k_a080) > 0 THEN json_extract(data, '$."' || _k_a080[1] || '"') END AS _v_a080,
         CASE WHEN len(_k_a081) > 0 THEN json_extract(data, '$."' || _k_a081[1] || '"') END AS _v_a081,
         CASE WHEN len(_k_a082) > 0 THEN json_extract(data, '$."' || _k_a082[1] || '"') END AS _v_a082,
         CASE WHEN len(_k_a083) > 0 THEN json_extract(data, '$."' || _k_a083[1] || '"') END AS _v_a083,
         CASE WHEN len(_k_a084) > 0 THEN json_extract(data, '$."' || _k_a084[1] || '"') END AS _v_a084,
         CASE WHEN len(_k_a085) > 0 THEN json_extract(data, '$."' || _k_a085[1] || '"') END AS _v_a085,
         CASE WHEN len(_k_a086) > 0 THEN json_extract(data, '$."' || _k_a086[1] || '"') END AS _v_a086,
         CASE WHEN len(_k_a087) > 0 THEN json_extract(data, '$."' || _k_a087[1] || '"') END AS _v_a087,
         CASE WHEN len(_k_a088) > 0 THEN json_extract(data, '$."' || _k_a088[1] || '"') END AS _v_a088,
         CASE WHEN len(_k_a089) > 0 THEN json_extract(data, '$."' || _k_a089[1] || '"') END AS _v_a089,
         CASE WHEN len(_k_a090) > 0 THEN json_extract(data, '$."' || _k_a090[1] || '"') END AS _v_a090,
         CASE WHEN len(_k_a091) > 0 THEN json_extract(data, '$."' || _k_a091[1] || '"') END AS _v_a091,
         CASE WHEN len(_k_a092) > 0 THEN json_extract(data, '$."' || _k_a092[1] || '"') END AS _v_a092,
         CASE WHEN len(_k_a093) > 0 THEN json_extract(data, '$."' || _k_a093[1] || '"') END AS _v_a093,
         CASE WHEN len(_k_a094) > 0 THEN json_extract(data, '$."' || _k_a094[1] || '"') END AS _v_a094,
         CASE WHEN len(_k_a095) > 0 THEN json_extract(data, '$."' || _k_a095[1] || '"') END AS _v_a095,
         CASE WHEN len(_k_a096) > 0 THEN json_extract(data, '$."' || _k_a096[1] || '"') END AS _v_a096,
         CASE WHEN len(_k_a097) > 0 THEN json_extract(data, '$."' || _k_a097[1] || '"') END AS _v_a097,
         CASE WHEN len(_k_a098) > 0 THEN json_extract(data, '$."' || _k_a098[1] || '"') END AS _v_a098,
         CASE WHEN len(_k_a099) > 0 THEN json_extract(data, '$."' || _k_a099[1] || '"') END AS _v_a099,
         CASE WHEN len(_k_a100) > 0 THEN json_extract(data, '$."' || _k_a100[1] || '"') END AS _v_a100,
         CASE WHEN len(_k_a101) > 0 THEN json_extract(data, '$."' || _k_a101[1] || '"') END AS _v_a101,
         CASE WHEN len(_k_a102) > 0 THEN json_extract(data, '$."' || _k_a102[1] || '"') END AS _v_a102,
         CASE WHEN len(_k_a103) > 0 THEN json_extract(data, '$."' || _k_a103[1] || '"') END AS _v_a103,
         CASE WHEN len(_k_a104) > 0 THEN json_extract(data, '$."' || _k_a104[1] || '"') END AS _v_a104,
         CASE WHEN len(_k_a105) > 0 THEN json_extract(data, '$."' || _k_a105[1] || '"') END AS _v_a105,
         CASE WHEN len(_k_a106) > 0 THEN json_extract(data, '$."' || _k_a106[1] || '"') END AS _v_a106,
         CASE WHEN len(_k_a107) > 0 THEN json_extract(data, '$."' || _k_a107[1] || '"') END AS _v_a107,
         CASE WHEN len(_k_a108) > 0 THEN json_extract(data, '$."' || _k_a108[1] || '"') END AS _v_a108,
         CASE WHEN len(_k_a109) > 0 THEN json_extract(data, '$."' || _k_a109[1] || '"') END AS _v_a109,
         CASE WHEN len(_k_a110) > 0 THEN json_extract(data, '$."' || _k_a110[1] || '"') END AS _v_a110,
         CASE WHEN len(_k_a111) > 0 THEN json_extract(data, '$."' || _k_a111[1] || '"') END AS _v_a111,
         CASE WHEN len(_k_a112) > 0 THEN json_extract(data, '$."' || _k_a112[1] || '"') END AS _v_a112,
         CASE WHEN len(_k_a113) > 0 THEN json_extract(data, '$."' || _k_a113[1] || '"') END AS _v_a113,
         CASE WHEN len(_k_a114) > 0 THEN json_extract(data, '$."' || _k_a114[1] || '"') END AS _v_a114,
         CASE WHEN len(_k_a115) > 0 THEN json_extract(data, '$."' || _k_a115[1] || '"') END AS _v_a115,
         CASE WHEN len(_k_a116) > 0 THEN json_extract(data, '$."' || _k_a116[1] || '"') END AS _v_a116,
         CASE WHEN len(_k_a117) > 0 THEN json_extract(data, '$."' || _k_a117[1] || '"') END AS _v_a117,
         CASE WHEN len(_k_a118) > 0 THEN json_extract(data, '$."' || _k_a118[1] || '"') END AS _v_a118,
         CASE WHEN len(_k_a119) > 0 THEN json_extract(data, '$."' || _k_a119[1] || '"') END AS _v_a119,
         CASE WHEN len(_k_a120) > 0 THEN json_extract(data, '$."' || _k_a120[1] || '"') END AS _v_a120,
         CASE WHEN len(_k_a121) > 0 THEN json_extract(data, '$."' || _k_a121[1] || '"') END AS _v_a121,
         CASE WHEN len(_k_a122) > 0 THEN json_extract(data, '$."' || _k_a122[1] || '"') END AS _v_a122,
         CASE WHEN len(_k_a123) > 0 THEN json_extract(data, '$."' || _k_a123[1] || '"') END AS _v_a123,
         CASE WHEN len(_k_a124) > 0 THEN json_extract(data, '$."' || _k_a124[1] || '"') END AS _v_a124,
         CASE WHEN len(_k_a125) > 0 THEN json_extract(data, '$."' || _k_a125[1] || '"') END AS _v_a125,
         CASE WHEN len(_k_a126) > 0 THEN json_extract(data, '$."' || _k_a126[1] || '"') END AS _v_a126,
         CASE WHEN len(_k_a127) > 0 THEN json_extract(data, '$."' || _k_a127[1] || '"') END AS _v_a127,
         CASE WHEN len(_k_a128) > 0 THEN json_extract(data, '$."' || _k_a128[1] || '"') END AS _v_a128,
         CASE WHEN len(_k_a129) > 0 THEN json_extract(data, '$."' || _k_a129[1] || '"') END AS _v_a129,
         CASE WHEN len(_k_a130) > 0 THEN json_extract(data, '$."' || _k_a130[1] || '"') END AS _v_a130,
         CASE WHEN len(_k_a131) > 0 THEN json_extract(data, '$."' || _k_a131[1] || '"') END AS _v_a131,
         CASE WHEN len(_k_a132) > 0 THEN json_extract(data, '$."' || _k_a132[1] || '"') END AS _v_a132,
         CASE WHEN len(_k_a133) > 0 THEN json_extract(data, '$."' || _k_a133[1] || '"') END AS _v_a133,
         CASE WHEN len(_k_a134) > 0 THEN json_extract(data, '$."' || _k_a134[1] || '"') END AS _v_a134,
         CASE WHEN len(_k_a135) > 0 THEN json_extract(data, '$."' || _k_a135[1] || '"') END AS _v_a135,
         CASE WHEN len(_k_a136) > 0 THEN json_extract(data, '$."' || _k_a136[1] || '"') END AS _v_a136,
         CASE WHEN len(_k_a137) > 0 THEN json_extract(data, '$."' || _k_a137[1] || '"') END AS _v_a137,
         CASE WHEN len(_k_a138) > 0 THEN json_extract(data, '$."' || _k_a138[1] || '"') END AS _v_a138,
         CASE WHEN len(_k_a139) > 0 THEN json_extract(data, '$."' || _k_a139[1] || '"') END AS _v_a139,
         CASE WHEN len(_k_a140) > 0 THEN json_extract(data, '$."' || _k_a140[1] || '"') END AS _v_a140,
         CASE WHEN len(_k_a141) > 0 THEN json_extract(data, '$."' || _k_a141[1] || '"') END AS _v_a141,
         CASE WHEN len(_k_a142) > 0 THEN json_extract(data, '$."' || _k_a142[1] || '"') END AS _v_a142,
         CASE WHEN len(_k_a143) > 0 THEN json_extract(data, '$."' || _k_a143[1] || '"') END AS _v_a143,
         CASE WHEN len(_k_a144) > 0 THEN json_extract(data, '$."' || _k_a144[1] || '"') END AS _v_a144,
         CASE WHEN len(_k_a145) > 0 THEN json_extract(data, '$."' || _k_a145[1] || '"') END AS _v_a145,
         CASE WHEN len(_k_a146) > 0 THEN json_extract(data, '$."' || _k_a146[1] || '"') END AS _v_a146,
         CASE WHEN len(_k_a147) > 0 THEN json_extract(data, '$."' || _k_a147[1] || '"') END AS _v_a147,
         CASE WHEN len(_k_a148) > 0 THEN json_extract(data, '$."' || _k_a148[1] || '"') END AS _v_a148,
         CASE WHEN len(_k_a149) > 0 THEN json_extract(data, '$."' || _k_a149[1] || '"') END AS _v_a149,
         CASE WHEN len(_k_a150) > 0 THEN json_extract(data, '$."' || _k_a150[1] || '"') END AS _v_a150
  FROM t_z1_k),
t_z1 AS (
  SELECT topic, "partition", "offset", "timestamp", operation, 'mdata.zart_attr' AS target, CASE WHEN collide THEN 'bad_type' WHEN len(_k_matnr) = 0 OR (operation <> 'delete' AND len(_k_a001) = 0) OR (operation <> 'delete' AND len(_k_a002) = 0) OR (operation <> 'delete' AND len(_k_a003) = 0) OR (operation <> 'delete' AND len(_k_a004) = 0) OR (operation <> 'delete' AND len(_k_a005) = 0) OR (operation <> 'delete' AND len(_k_a006) = 0) OR (operation <> 'delete' AND len(_k_a007) = 0) OR (operation <> 'delete' AND len(_k_a008) = 0) OR (operation <> 'delete' AND len(_k_a009) = 0) OR (operation <> 'delete' AND len(_k_a010) = 0) OR (operation <> 'delete' AND len(_k_a011) = 0) OR (operation <> 'delete' AND len(_k_a012) = 0) OR (operation <> 'delete' AND len(_k_a013) = 0) OR (operation <> 'delete' AND len(_k_a014) = 0) OR (operation <> 'delete' AND len(_k_a015) = 0) OR (operation <> 'delete' AND len(_k_a016) = 0) OR (operation <> 'delete' AND len(_k_a017) = 0) OR (operation <> 'delete' AND len(_k_a018) = 0) OR (operation <> 'delete' AND len(_k_a019) = 0) OR (operation <> 'delete' AND len(_k_a020) = 0) OR (operation <> 'delete' AND len(_k_a021) = 0) OR (operation <> 'delete' AND len(_k_a022) = 0) OR (operation <> 'delete' AND len(_k_a023) = 0) OR (operation <> 'delete' AND len(_k_a024) = 0) OR (operation <> 'delete' AND len(_k_a025) = 0) OR (operation <> 'delete' AND len(_k_a026) = 0) OR (operation <> 'delete' AND len(_k_a027) = 0) OR (operation <> 'delete' AND len(_k_a028) = 0) OR (operation <> 'delete' AND len(_k_a029) = 0) OR (operation <> 'delete' AND len(_k_a030) = 0) OR (operation <> 'delete' AND len(_k_a031) = 0) OR (operation <> 'delete' AND len(_k_a032) = 0) OR (operation <> 'delete' AND len(_k_a033) = 0) OR (operation <> 'delete' AND len(_k_a034) = 0) OR (operation <> 'delete' AND len(_k_a035) = 0) OR (operation <> 'delete' AND len(_k_a036) = 0) OR (operation <> 'delete' AND len(_k_a037) = 0) OR (operation <> 'delete' AND len(_k_a038) = 0) OR (operation <> 'delete' AND len(_k_a039) = 0) OR (operation <> 'delete' AND len(_k_a040) = 0) OR (operation <> 'delete' AND len(_k_a041) = 0) OR (operation <> 'delete' AND len(_k_a042) = 0) OR (operation <> 'delete' AND len(_k_a043) = 0) OR (operation <> 'delete' AND len(_k_a044) = 0) OR (operation <> 'delete' AND len(_k_a045) = 0) OR (operation <> 'delete' AND len(_k_a046) = 0) OR (operation <> 'delete' AND len(_k_a047) = 0) OR (operation <> 'delete' AND len(_k_a048) = 0) OR (operation <> 'delete' AND len(_k_a049) = 0) OR (operation <> 'delete' AND len(_k_a050) = 0) OR (operation <> 'delete' AND len(_k_a051) = 0) OR (operation <> 'delete' AND len(_k_a052) = 0) OR (operation <> 'delete' AND len(_k_a053) = 0) OR (operation <> 'delete' AND len(_k_a054) = 0) OR (operation <> 'delete' AND len(_k_a055) = 0) OR (operation <> 'delete' AND len(_k_a056) = 0) OR (operation <> 'delete' AND len(_k_a057) = 0) OR (operation <> 'delete' AND len(_k_a058) = 0) OR (operation <> 'delete' AND len(_k_a059) = 0) OR (operation <> 'delete' AND len(_k_a060) = 0) OR (operation <> 'delete' AND len(_k_a061) = 0) OR (operation <> 'delete' AND len(_k_a062) = 0) OR (operation <> 'delete' AND len(_k_a063) = 0) OR (operation <> 'delete' AND len(_k_a064) = 0) OR (operation <> 'delete' AND len(_k_a065) = 0) OR (operation <> 'delete' AND len(_k_a066) = 0) OR (operation <> 'delete' AND len(_k_a067) = 0) OR (operation <> 'delete' AND len(_k_a068) = 0) OR (operation <> 'delete' AND len(_k_a069) = 0) OR (operation <> 'delete' AND len(_k_a070) = 0) OR (operation <> 'delete' AND len(_k_a071) = 0) OR (operation <> 'delete' AND len(_k_a072) = 0) OR (operation <> 'delete' AND len(_k_a073) = 0) OR (operation <> 'delete' AND len(_k_a074) = 0) OR (operation <> 'delete' AND len(_k_a075) = 0) OR (operation <> 'delete' AND len(_k_a076) = 0) OR (operation <> 'delete' AND len(_k_a077) = 0) OR (operation <> 'delete' AND len(_k_a078) = 0) OR (operation <> 'delete' AND len(_k_a079) = 0) OR (operation <> 'delete' AND len(_k_a080) = 0) OR (operation <> 'delete' AND len(_k_a081) = 0) OR (operation <> 'delete' AND len(_k_a082) = 0) OR (operation <> 'delete' AND len(_k_a083) = 0) OR (operation <> 'delete' AND len(_k_a084) = 0) OR (operation <> 'delete' AND len(_k_a085) = 0) OR (operation <> 'delete' AND len(_k_a086) = 0) OR (operation <> 'delete' AND len(_k_a087) = 0) OR (operation <> 'delete' AND len(_k_a088) = 0) OR (operation <> 'delete' AND len(_k_a089) = 0) OR (operation <> 'delete' AND len(_k_a090) = 0) OR (operation <> 'delete' AND len(_k_a091) = 0) OR (operation <> 'delete' AND len(_k_a092) = 0) OR (operation <> 'delete' AND len(_k_a093) = 0) OR (operation <> 'delete' AND len(_k_a094) = 0) OR (operation <> 'delete' AND len(_k_a095) = 0) OR (operation <> 'delete' AND len(_k_a096) = 0) OR (operation <> 'delete' AND len(_k_a097) = 0) OR (operation <> 'delete' AND len(_k_a098) = 0) OR (operation <> 'delete' AND len(_k_a099) = 0) OR (operation <> 'delete' AND len(_k_a100) = 0) OR (operation <> 'delete' AND len(_k_a101) = 0) OR (operation <> 'delete' AND len(_k_a102) = 0) OR (operation <> 'delete' AND len(_k_a103) = 0) OR (operation <> 'delete' AND len(_k_a104) = 0) OR (operation <> 'delete' AND len(_k_a105) = 0) OR (operation <> 'delete' AND len(_k_a106) = 0) OR (operation <> 'delete' AND len(_k_a107) = 0) OR (operation <> 'delete' AND len(_k_a108) = 0) OR (operation <> 'delete' AND len(_k_a109) = 0) OR (operation <> 'delete' AND len(_k_a110) = 0) OR (operation <> 'delete' AND len(_k_a111) = 0) OR (operation <> 'delete' AND len(_k_a112) = 0) OR (operation <> 'delete' AND len(_k_a113) = 0) OR (operation <> 'delete' AND len(_k_a114) = 0) OR (operation <> 'delete' AND len(_k_a115) = 0) OR (operation <> 'delete' AND len(_k_a116) = 0) OR (operation <> 'delete' AND len(_k_a117) = 0) OR (operation <> 'delete' AND len(_k_a118) = 0) OR (operation <> 'delete' AND len(_k_a119) = 0) OR (operation <> 'delete' AND len(_k_a120) = 0) OR (operation <> 'delete' AND len(_k_a121) = 0) OR (operation <> 'delete' AND len(_k_a122) = 0) OR (operation <> 'delete' AND len(_k_a123) = 0) OR (operation <> 'delete' AND len(_k_a124) = 0) OR (operation <> 'delete' AND len(_k_a125) = 0) OR (operation <> 'delete' AND len(_k_a126) = 0) OR (operation <> 'delete' AND len(_k_a127) = 0) OR (operation <> 'delete' AND len(_k_a128) = 0) OR (operation <> 'delete' AND len(_k_a129) = 0) OR (operation <> 'delete' AND len(_k_a130) = 0) OR (operation <> 'delete' AND len(_k_a131) = 0) OR (operation <> 'delete' AND len(_k_a132) = 0) OR (operation <> 'delete' AND len(_k_a133) = 0) OR (operation <> 'delete' AND len(_k_a134) = 0) OR (operation <> 'delete' AND len(_k_a135) = 0) OR (operation <> 'delete' AND len(_k_a136) = 0) OR (operation <> 'delete' AND len(_k_a137) = 0) OR (operation <> 'delete' AND len(_k_a138) = 0) OR (operation <> 'delete' AND len(_k_a139) = 0) OR (operation <> 'delete' AND len(_k_a140) = 0) OR (operation <> 'delete' AND len(_k_a141) = 0) OR (operation <> 'delete' AND len(_k_a142) = 0) OR (operation <> 'delete' AND len(_k_a143) = 0) OR (operation <> 'delete' AND len(_k_a144) = 0) OR (operation <> 'delete' AND len(_k_a145) = 0) OR (operation <> 'delete' AND len(_k_a146) = 0) OR (operation <> 'delete' AND len(_k_a147) = 0) OR (operation <> 'delete' AND len(_k_a148) = 0) OR (operation <> 'delete' AND len(_k_a149) = 0) OR (operation <> 'delete' AND len(_k_a150) = 0) THEN 'missing_column' WHEN json_type(_v_matnr) = 'NULL' THEN 'null_key' WHEN NOT (json_type(_v_matnr) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a001) > 0 AND NOT json_type(_v_a001) = 'NULL' AND NOT (json_type(_v_a001) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a002) > 0 AND NOT json_type(_v_a002) = 'NULL' AND NOT (json_type(_v_a002) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a003) > 0 AND NOT json_type(_v_a003) = 'NULL' AND NOT (json_type(_v_a003) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a004) > 0 AND NOT json_type(_v_a004) = 'NULL' AND NOT (json_type(_v_a004) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a005) > 0 AND NOT json_type(_v_a005) = 'NULL' AND NOT (json_type(_v_a005) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a006) > 0 AND NOT json_type(_v_a006) = 'NULL' AND NOT (json_type(_v_a006) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a007) > 0 AND NOT json_type(_v_a007) = 'NULL' AND NOT (json_type(_v_a007) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a008) > 0 AND NOT json_type(_v_a008) = 'NULL' AND NOT (json_type(_v_a008) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a009) > 0 AND NOT json_type(_v_a009) = 'NULL' AND NOT (json_type(_v_a009) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a010) > 0 AND NOT json_type(_v_a010) = 'NULL' AND NOT (json_type(_v_a010) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a011) > 0 AND NOT json_type(_v_a011) = 'NULL' AND NOT (json_type(_v_a011) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a012) > 0 AND NOT json_type(_v_a012) = 'NULL' AND NOT (json_type(_v_a012) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a013) > 0 AND NOT json_type(_v_a013) = 'NULL' AND NOT (json_type(_v_a013) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a014) > 0 AND NOT json_type(_v_a014) = 'NULL' AND NOT (json_type(_v_a014) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a015) > 0 AND NOT json_type(_v_a015) = 'NULL' AND NOT (json_type(_v_a015) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a016) > 0 AND NOT json_type(_v_a016) = 'NULL' AND NOT (json_type(_v_a016) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a017) > 0 AND NOT json_type(_v_a017) = 'NULL' AND NOT (json_type(_v_a017) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a018) > 0 AND NOT json_type(_v_a018) = 'NULL' AND NOT (json_type(_v_a018) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a019) > 0 AND NOT json_type(_v_a019) = 'NULL' AND NOT (json_type(_v_a019) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a020) > 0 AND NOT json_type(_v_a020) = 'NULL' AND NOT (json_type(_v_a020) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a021) > 0 AND NOT json_type(_v_a021) = 'NULL' AND NOT (json_type(_v_a021) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a022) > 0 AND NOT json_type(_v_a022) = 'NULL' AND NOT (json_type(_v_a022) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a023) > 0 AND NOT json_type(_v_a023) = 'NULL' AND NOT (json_type(_v_a023) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a024) > 0 AND NOT json_type(_v_a024) = 'NULL' AND NOT (json_type(_v_a024) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a025) > 0 AND NOT json_type(_v_a025) = 'NULL' AND NOT (json_type(_v_a025) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a026) > 0 AND NOT json_type(_v_a026) = 'NULL' AND NOT (json_type(_v_a026) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a027) > 0 AND NOT json_type(_v_a027) = 'NULL' AND NOT (json_type(_v_a027) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a028) > 0 AND NOT json_type(_v_a028) = 'NULL' AND NOT (json_type(_v_a028) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a029) > 0 AND NOT json_type(_v_a029) = 'NULL' AND NOT (json_type(_v_a029) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a030) > 0 AND NOT json_type(_v_a030) = 'NULL' AND NOT (json_type(_v_a030) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a031) > 0 AND NOT json_type(_v_a031) = 'NULL' AND NOT (json_type(_v_a031) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a032) > 0 AND NOT json_type(_v_a032) = 'NULL' AND NOT (json_type(_v_a032) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a033) > 0 AND NOT json_type(_v_a033) = 'NULL' AND NOT (json_type(_v_a033) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a034) > 0 AND NOT json_type(_v_a034) = 'NULL' AND NOT (json_type(_v_a034) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a035) > 0 AND NOT json_type(_v_a035) = 'NULL' AND NOT (json_type(_v_a035) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a036) > 0 AND NOT json_type(_v_a036) = 'NULL' AND NOT (json_type(_v_a036) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a037) > 0 AND NOT json_type(_v_a037) = 'NULL' AND NOT (json_type(_v_a037) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a038) > 0 AND NOT json_type(_v_a038) = 'NULL' AND NOT (json_type(_v_a038) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a039) > 0 AND NOT json_type(_v_a039) = 'NULL' AND NOT (json_type(_v_a039) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a040) > 0 AND NOT json_type(_v_a040) = 'NULL' AND NOT (json_type(_v_a040) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a041) > 0 AND NOT json_type(_v_a041) = 'NULL' AND NOT (json_type(_v_a041) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a042) > 0 AND NOT json_type(_v_a042) = 'NULL' AND NOT (json_type(_v_a042) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a043) > 0 AND NOT json_type(_v_a043) = 'NULL' AND NOT (json_type(_v_a043) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a044) > 0 AND NOT json_type(_v_a044) = 'NULL' AND NOT (json_type(_v_a044) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a045) > 0 AND NOT json_type(_v_a045) = 'NULL' AND NOT (json_type(_v_a045) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a046) > 0 AND NOT json_type(_v_a046) = 'NULL' AND NOT (json_type(_v_a046) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a047) > 0 AND NOT json_type(_v_a047) = 'NULL' AND NOT (json_type(_v_a047) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a048) > 0 AND NOT json_type(_v_a048) = 'NULL' AND NOT (json_type(_v_a048) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a049) > 0 AND NOT json_type(_v_a049) = 'NULL' AND NOT (json_type(_v_a049) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a050) > 0 AND NOT json_type(_v_a050) = 'NULL' AND NOT (json_type(_v_a050) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a051) > 0 AND NOT json_type(_v_a051) = 'NULL' AND NOT (json_type(_v_a051) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a052) > 0 AND NOT json_type(_v_a052) = 'NULL' AND NOT (json_type(_v_a052) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a053) > 0 AND NOT json_type(_v_a053) = 'NULL' AND NOT (json_type(_v_a053) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a054) > 0 AND NOT json_type(_v_a054) = 'NULL' AND NOT (json_type(_v_a054) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a055) > 0 AND NOT json_type(_v_a055) = 'NULL' AND NOT (json_type(_v_a055) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a056) > 0 AND NOT json_type(_v_a056) = 'NULL' AND NOT (json_type(_v_a056) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a057) > 0 AND NOT json_type(_v_a057) = 'NULL' AND NOT (json_type(_v_a057) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a058) > 0 AND NOT json_type(_v_a058) = 'NULL' AND NOT (json_type(_v_a058) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a059) > 0 AND NOT json_type(_v_a059) = 'NULL' AND NOT (json_type(_v_a059) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a060) > 0 AND NOT json_type(_v_a060) = 'NULL' AND NOT (json_type(_v_a060) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a061) > 0 AND NOT json_type(_v_a061) = 'NULL' AND NOT (json_type(_v_a061) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a062) > 0 AND NOT json_type(_v_a062) = 'NULL' AND NOT (json_type(_v_a062) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a063) > 0 AND NOT json_type(_v_a063) = 'NULL' AND NOT (json_type(_v_a063) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a064) > 0 AND NOT json_type(_v_a064) = 'NULL' AND NOT (json_type(_v_a064) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a065) > 0 AND NOT json_type(_v_a065) = 'NULL' AND NOT (json_type(_v_a065) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a066) > 0 AND NOT json_type(_v_a066) = 'NULL' AND NOT (json_type(_v_a066) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a067) > 0 AND NOT json_type(_v_a067) = 'NULL' AND NOT (json_type(_v_a067) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a068) > 0 AND NOT json_type(_v_a068) = 'NULL' AND NOT (json_type(_v_a068) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a069) > 0 AND NOT json_type(_v_a069) = 'NULL' AND NOT (json_type(_v_a069) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a070) > 0 AND NOT json_type(_v_a070) = 'NULL' AND NOT (json_type(_v_a070) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a071) > 0 AND NOT json_type(_v_a071) = 'NULL' AND NOT (json_type(_v_a071) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a072) > 0 AND NOT json_type(_v_a072) = 'NULL' AND NOT (json_type(_v_a072) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a073) > 0 AND NOT json_type(_v_a073) = 'NULL' AND NOT (json_type(_v_a073) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a074) > 0 AND NOT json_type(_v_a074) = 'NULL' AND NOT (json_type(_v_a074) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a075) > 0 AND NOT json_type(_v_a075) = 'NULL' AND NOT (json_type(_v_a075) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a076) > 0 AND NOT json_type(_v_a076) = 'NULL' AND NOT (json_type(_v_a076) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a077) > 0 AND NOT json_type(_v_a077) = 'NULL' AND NOT (json_type(_v_a077) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a078) > 0 AND NOT json_type(_v_a078) = 'NULL' AND NOT (json_type(_v_a078) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a079) > 0 AND NOT json_type(_v_a079) = 'NULL' AND NOT (json_type(_v_a079) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a080) > 0 AND NOT json_type(_v_a080) = 'NULL' AND NOT (json_type(_v_a080) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a081) > 0 AND NOT json_type(_v_a081) = 'NULL' AND NOT (json_type(_v_a081) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a082) > 0 AND NOT json_type(_v_a082) = 'NULL' AND NOT (json_type(_v_a082) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a083) > 0 AND NOT json_type(_v_a083) = 'NULL' AND NOT (json_type(_v_a083) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a084) > 0 AND NOT json_type(_v_a084) = 'NULL' AND NOT (json_type(_v_a084) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a085) > 0 AND NOT json_type(_v_a085) = 'NULL' AND NOT (json_type(_v_a085) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a086) > 0 AND NOT json_type(_v_a086) = 'NULL' AND NOT (json_type(_v_a086) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a087) > 0 AND NOT json_type(_v_a087) = 'NULL' AND NOT (json_type(_v_a087) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a088) > 0 AND NOT json_type(_v_a088) = 'NULL' AND NOT (json_type(_v_a088) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a089) > 0 AND NOT json_type(_v_a089) = 'NULL' AND NOT (json_type(_v_a089) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a090) > 0 AND NOT json_type(_v_a090) = 'NULL' AND NOT (json_type(_v_a090) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a091) > 0 AND NOT json_type(_v_a091) = 'NULL' AND NOT (json_type(_v_a091) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a092) > 0 AND NOT json_type(_v_a092) = 'NULL' AND NOT (json_type(_v_a092) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a093) > 0 AND NOT json_type(_v_a093) = 'NULL' AND NOT (json_type(_v_a093) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a094) > 0 AND NOT json_type(_v_a094) = 'NULL' AND NOT (json_type(_v_a094) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a095) > 0 AND NOT json_type(_v_a095) = 'NULL' AND NOT (json_type(_v_a095) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a096) > 0 AND NOT json_type(_v_a096) = 'NULL' AND NOT (json_type(_v_a096) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a097) > 0 AND NOT json_type(_v_a097) = 'NULL' AND NOT (json_type(_v_a097) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a098) > 0 AND NOT json_type(_v_a098) = 'NULL' AND NOT (json_type(_v_a098) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a099) > 0 AND NOT json_type(_v_a099) = 'NULL' AND NOT (json_type(_v_a099) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a100) > 0 AND NOT json_type(_v_a100) = 'NULL' AND NOT (json_type(_v_a100) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a101) > 0 AND NOT json_type(_v_a101) = 'NULL' AND NOT (json_type(_v_a101) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a102) > 0 AND NOT json_type(_v_a102) = 'NULL' AND NOT (json_type(_v_a102) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a103) > 0 AND NOT json_type(_v_a103) = 'NULL' AND NOT (json_type(_v_a103) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a104) > 0 AND NOT json_type(_v_a104) = 'NULL' AND NOT (json_type(_v_a104) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a105) > 0 AND NOT json_type(_v_a105) = 'NULL' AND NOT (json_type(_v_a105) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a106) > 0 AND NOT json_type(_v_a106) = 'NULL' AND NOT (json_type(_v_a106) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a107) > 0 AND NOT json_type(_v_a107) = 'NULL' AND NOT (json_type(_v_a107) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a108) > 0 AND NOT json_type(_v_a108) = 'NULL' AND NOT (json_type(_v_a108) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a109) > 0 AND NOT json_type(_v_a109) = 'NULL' AND NOT (json_type(_v_a109) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a110) > 0 AND NOT json_type(_v_a110) = 'NULL' AND NOT (json_type(_v_a110) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a111) > 0 AND NOT json_type(_v_a111) = 'NULL' AND NOT (json_type(_v_a111) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a112) > 0 AND NOT json_type(_v_a112) = 'NULL' AND NOT (json_type(_v_a112) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a113) > 0 AND NOT json_type(_v_a113) = 'NULL' AND NOT (json_type(_v_a113) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a114) > 0 AND NOT json_type(_v_a114) = 'NULL' AND NOT (json_type(_v_a114) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a115) > 0 AND NOT json_type(_v_a115) = 'NULL' AND NOT (json_type(_v_a115) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a116) > 0 AND NOT json_type(_v_a116) = 'NULL' AND NOT (json_type(_v_a116) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a117) > 0 AND NOT json_type(_v_a117) = 'NULL' AND NOT (json_type(_v_a117) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a118) > 0 AND NOT json_type(_v_a118) = 'NULL' AND NOT (json_type(_v_a118) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a119) > 0 AND NOT json_type(_v_a119) = 'NULL' AND NOT (json_type(_v_a119) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a120) > 0 AND NOT json_type(_v_a120) = 'NULL' AND NOT (json_type(_v_a120) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a121) > 0 AND NOT json_type(_v_a121) = 'NULL' AND NOT (json_type(_v_a121) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a122) > 0 AND NOT json_type(_v_a122) = 'NULL' AND NOT (json_type(_v_a122) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a123) > 0 AND NOT json_type(_v_a123) = 'NULL' AND NOT (json_type(_v_a123) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a124) > 0 AND NOT json_type(_v_a124) = 'NULL' AND NOT (json_type(_v_a124) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a125) > 0 AND NOT json_type(_v_a125) = 'NULL' AND NOT (json_type(_v_a125) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a126) > 0 AND NOT json_type(_v_a126) = 'NULL' AND NOT (json_type(_v_a126) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a127) > 0 AND NOT json_type(_v_a127) = 'NULL' AND NOT (json_type(_v_a127) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a128) > 0 AND NOT json_type(_v_a128) = 'NULL' AND NOT (json_type(_v_a128) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a129) > 0 AND NOT json_type(_v_a129) = 'NULL' AND NOT (json_type(_v_a129) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a130) > 0 AND NOT json_type(_v_a130) = 'NULL' AND NOT (json_type(_v_a130) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a131) > 0 AND NOT json_type(_v_a131) = 'NULL' AND NOT (json_type(_v_a131) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a132) > 0 AND NOT json_type(_v_a132) = 'NULL' AND NOT (json_type(_v_a132) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a133) > 0 AND NOT json_type(_v_a133) = 'NULL' AND NOT (json_type(_v_a133) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a134) > 0 AND NOT json_type(_v_a134) = 'NULL' AND NOT (json_type(_v_a134) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a135) > 0 AND NOT json_type(_v_a135) = 'NULL' AND NOT (json_type(_v_a135) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a136) > 0 AND NOT json_type(_v_a136) = 'NULL' AND NOT (json_type(_v_a136) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a137) > 0 AND NOT json_type(_v_a137) = 'NULL' AND NOT (json_type(_v_a137) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a138) > 0 AND NOT json_type(_v_a138) = 'NULL' AND NOT (json_type(_v_a138) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a139) > 0 AND NOT json_type(_v_a139) = 'NULL' AND NOT (json_type(_v_a139) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a140) > 0 AND NOT json_type(_v_a140) = 'NULL' AND NOT (json_type(_v_a140) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a141) > 0 AND NOT json_type(_v_a141) = 'NULL' AND NOT (json_type(_v_a141) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a142) > 0 AND NOT json_type(_v_a142) = 'NULL' AND NOT (json_type(_v_a142) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a143) > 0 AND NOT json_type(_v_a143) = 'NULL' AND NOT (json_type(_v_a143) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a144) > 0 AND NOT json_type(_v_a144) = 'NULL' AND NOT (json_type(_v_a144) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a145) > 0 AND NOT json_type(_v_a145) = 'NULL' AND NOT (json_type(_v_a145) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a146) > 0 AND NOT json_type(_v_a146) = 'NULL' AND NOT (json_type(_v_a146) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a147) > 0 AND NOT json_type(_v_a147) = 'NULL' AND NOT (json_type(_v_a147) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a148) > 0 AND NOT json_type(_v_a148) = 'NULL' AND NOT (json_type(_v_a148) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a149) > 0 AND NOT json_type(_v_a149) = 'NULL' AND NOT (json_type(_v_a149) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a150) > 0 AND NOT json_type(_v_a150) = 'NULL' AND NOT (json_type(_v_a150) = 'VARCHAR') THEN 'bad_type' END AS reason,
         CASE WHEN json_type(_v_matnr) <> 'NULL' AND (json_type(_v_matnr) = 'VARCHAR') THEN (_v_matnr->>'$') END AS matnr,
         CASE WHEN json_type(_v_a001) <> 'NULL' AND (json_type(_v_a001) = 'VARCHAR') THEN (_v_a001->>'$') END AS a001,
         CASE WHEN json_type(_v_a002) <> 'NULL' AND (json_type(_v_a002) = 'VARCHAR') THEN (_v_a002->>'$') END AS a002,
         CASE WHEN json_type(_v_a003) <> 'NULL' AND (json_type(_v_a003) = 'VARCHAR') THEN (_v_a003->>'$') END AS a003,
         CASE WHEN json_type(_v_a004) <> 'NULL' AND (json_type(_v_a004) = 'VARCHAR') THEN (_v_a004->>'$') END AS a004,
         CASE WHEN json_type(_v_a005) <> 'NULL' AND (json_type(_v_a005) = 'VARCHAR') THEN (_v_a005->>'$') END AS a005,
         CASE WHEN json_type(_v_a006) <> 'NULL' AND (json_type(_v_a006) = 'VARCHAR') THEN (_v_a006->>'$') END AS a006,
         CASE WHEN json_type(_v_a007) <> 'NULL' AND (json_type(_v_a007) = 'VARCHAR') THEN (_v_a007->>'$') END AS a007,
         CASE WHEN json_type(_v_a008) <> 'NULL' AND (json_type(_v_a008) = 'VARCHAR') THEN (_v_a008->>'$') END AS a008,
         CASE WHEN json_type(_v_a009) <> 'NULL' AND (json_type(_v_a009) = 'VARCHAR') THEN (_v_a009->>'$') END AS a009,
         CASE WHEN json_type(_v_a010) <> 'NULL' AND (json_type(_v_a010) = 'VARCHAR') THEN (_v_a010->>'$') END AS a010,
         CASE WHEN json_type(_v_a011) <> 'NULL' AND (json_type(_v_a011) = 'VARCHAR') THEN (_v_a011->>'$') END AS a011,
         CASE WHEN json_type(_v_a012) <> 'NULL' AND (json_type(_v_a012) = 'VARCHAR') THEN (_v_a012->>'$') END AS a012,
         CASE WHEN json_type(_v_a013) <> 'NULL' AND (json_type(_v_a013) = 'VARCHAR') THEN (_v_a013->>'$') END AS a013,
         CASE WHEN json_type(_v_a014) <> 'NULL' AND (json_type(_v_a014) = 'VARCHAR') THEN (_v_a014->>'$') END AS a014,
         CASE WHEN json_type(_v_a015) <> 'NULL' AND (json_type(_v_a015) = 'VARCHAR') THEN (_v_a015->>'$') END AS a015,
         CASE WHEN json_type(_v_a016) <> 'NULL' AND (json_type(_v_a016) = 'VARCHAR') THEN (_v_a016->>'$') END AS a016,
         CASE WHEN json_type(_v_a017) <> 'NULL' AND (json_type(_v_a017) = 'VARCHAR') THEN (_v_a017->>'$') END AS a017,
         CASE WHEN json_type(_v_a018) <> 'NULL' AND (json_type(_v_a018) = 'VARCHAR') THEN (_v_a018->>'$') END AS a018,
         CASE WHEN json_type(_v_a019) <> 'NULL' AND (json_type(_v_a019) = 'VARCHAR') THEN (_v_a019->>'$') END AS a019,
         CASE WHEN json_type(_v_a020) <> 'NULL' AND (json_type(_v_a020) = 'VARCHAR') THEN (_v_a020->>'$') END AS a020,
         CASE WHEN json_type(_v_a021) <> 'NULL' AND (json_type(_v_a021) = 'VARCHAR') THEN (_v_a021->>'$') END AS a021,
         CASE WHEN json_type(_v_a022) <> 'NULL' AND (json_type(_v_a022) = 'VARCHAR') THEN (_v_a022->>'$') END AS a022,
         CASE WHEN json_type(_v_a023) <> 'NULL' AND (json_type(_v_a023) = 'VARCHAR') THEN (_v_a023->>'$') END AS a023,
         CASE WHEN json_type(_v_a024) <> 'NULL' AND (json_type(_v_a024) = 'VARCHAR') THEN (_v_a024->>'$') END AS a024,
         CASE WHEN json_type(_v_a025) <> 'NULL' AND (json_type(_v_a025) = 'VARCHAR') THEN (_v_a025->>'$') END AS a025,
         CASE WHEN json_type(_v_a026) <> 'NULL' AND (json_type(_v_a026) = 'VARCHAR') THEN (_v_a026->>'$') END AS a026,
         CASE WHEN json_type(_v_a027) <> 'NULL' AND (json_type(_v_a027) = 'VARCHAR') THEN (_v_a027->>'$') END AS a027,
         CASE WHEN json_type(_v_a028) <> 'NULL' AND (json_type(_v_a028) = 'VARCHAR') THEN (_v_a028->>'$') END AS a028,
         CASE WHEN json_type(_v_a029) <> 'NULL' AND (json_type(_v_a029) = 'VARCHAR') THEN (_v_a029->>'$') END AS a029,
         CASE WHEN json_type(_v_a030) <> 'NULL' AND (json_type(_v_a030) = 'VARCHAR') THEN (_v_a030->>'$') END AS a030,
         CASE WHEN json_type(_v_a031) <> 'NULL' AND (json_type(_v_a031) = 'VARCHAR') THEN (_v_a031->>'$') END AS a031,
         CASE WHEN json_type(_v_a032) <> 'NULL' AND (json_type(_v_a032) = 'VARCHAR') THEN (_v_a032->>'$') END AS a032,
         CASE WHEN json_type(_v_a033) <> 'NULL' AND (json_type(_v_a033) = 'VARCHAR') THEN (_v_a033->>'$') END AS a033,
         CASE WHEN json_type(_v_a034) <> 'NULL' AND (json_type(_v_a034) = 'VARCHAR') THEN (_v_a034->>'$') END AS a034,
         CASE WHEN json_type(_v_a035) <> 'NULL' AND (json_type(_v_a035) = 'VARCHAR') THEN (_v_a035->>'$') END AS a035,
         CASE WHEN json_type(_v_a036) <> 'NULL' AND (json_type(_v_a036) = 'VARCHAR') THEN (_v_a036->>'$') END AS a036,
         CASE WHEN json_type(_v_a037) <> 'NULL' AND (json_type(_v_a037) = 'VARCHAR') THEN (_v_a037->>'$') END AS a037,
         CASE WHEN json_type(_v_a038) <> 'NULL' AND (json_type(_v_a038) = 'VARCHAR') THEN (_v_a038->>'$') END AS a038,
         CASE WHEN json_type(_v_a039) <> 'NULL' AND (json_type(_v_a039) = 'VARCHAR') THEN (_v_a039->>'$') END AS a039,
         CASE WHEN json_type(_v_a040) <> 'NULL' AND (json_type(_v_a040) = 'VARCHAR') THEN (_v_a040->>'$') END AS a040,
         CASE WHEN json_type(_v_a041) <> 'NULL' AND (json_type(_v_a041) = 'VARCHAR') THEN (_v_a041->>'$') END AS a041,
         CASE WHEN json_type(_v_a042) <> 'NULL' AND (json_type(_v_a042) = 'VARCHAR') THEN (_v_a042->>'$') END AS a042,
         CASE WHEN json_type(_v_a043) <> 'NULL' AND (json_type(_v_a043) = 'VARCHAR') THEN (_v_a043->>'$') END AS a043,
         CASE WHEN json_type(_v_a044) <> 'NULL' AND (json_type(_v_a044) = 'VARCHAR') THEN (_v_a044->>'$') END AS a044,
         CASE WHEN json_type(_v_a045) <> 'NULL' AND (json_type(_v_a045) = 'VARCHAR') THEN (_v_a045->>'$') END AS a045,
         CASE WHEN json_type(_v_a046) <> 'NULL' AND (json_type(_v_a046) = 'VARCHAR') THEN (_v_a046->>'$') END AS a046,
         CASE WHEN json_type(_v_a047) <> 'NULL' AND (json_type(_v_a047) = 'VARCHAR') THEN (_v_a047->>'$') END AS a047,
         CASE WHEN json_type(_v_a048) <> 'NULL' AND (json_type(_v_a048) = 'VARCHAR') THEN (_v_a048->>'$') END AS a048,
         CASE WHEN json_type(_v_a049) <> 'NULL' AND (json_type(_v_a049) = 'VARCHAR') THEN (_v_a049->>'$') END AS a049,
         CASE WHEN json_type(_v_a050) <> 'NULL' AND (json_type(_v_a050) = 'VARCHAR') THEN (_v_a050->>'$') END AS a050,
         CASE WHEN json_type(_v_a051) <> 'NULL' AND (json_type(_v_a051) = 'VARCHAR') THEN (_v_a051->>'$') END AS a051,
         CASE WHEN json_type(_v_a052) <> 'NULL' AND (json_type(_v_a052) = 'VARCHAR') THEN (_v_a052->>'$') END AS a052,
         CASE WHEN json_type(_v_a053) <> 'NULL' AND (json_type(_v_a053) = 'VARCHAR') THEN (_v_a053->>'$') END AS a053,
         CASE WHEN json_type(_v_a054) <> 'NULL' AND (json_type(_v_a054) = 'VARCHAR') THEN (_v_a054->>'$') END AS a054,
         CASE WHEN json_type(_v_a055) <> 'NULL' AND (json_type(_v_a055) = 'VARCHAR') THEN (_v_a055->>'$') END AS a055,
         CASE WHEN json_type(_v_a056) <> 'NULL' AND (json_type(_v_a056) = 'VARCHAR') THEN (_v_a056->>'$') END AS a056,
         CASE WHEN json_type(_v_a057) <> 'NULL' AND (json_type(_v_a057) = 'VARCHAR') THEN (_v_a057->>'$') END AS a057,
         CASE WHEN json_type(_v_a058) <> 'NULL' AND (json_type(_v_a058) = 'VARCHAR') THEN (_v_a058->>'$') END AS a058,
         CASE WHEN json_type(_v_a059) <> 'NULL' AND (json_type(_v_a059) = 'VARCHAR') THEN (_v_a059->>'$') END AS a059,
         CASE WHEN json_type(_v_a060) <> 'NULL' AND (json_type(_v_a060) = 'VARCHAR') THEN (_v_a060->>'$') END AS a060,
         CASE WHEN json_type(_v_a061) <> 'NULL' AND (json_type(_v_a061) = 'VARCHAR') THEN (_v_a061->>'$') END AS a061,
         CASE WHEN json_type(_v_a062) <> 'NULL' AND (json_type(_v_a062) = 'VARCHAR') THEN (_v_a062->>'$') END AS a062,
         CASE WHEN json_type(_v_a063) <> 'NULL' AND (json_type(_v_a063) = 'VARCHAR') THEN (_v_a063->>'$') END AS a063,
         CASE WHEN json_type(_v_a064) <> 'NULL' AND (json_type(_v_a064) = 'VARCHAR') THEN (_v_a064->>'$') END AS a064,
         CASE WHEN json_type(_v_a065) <> 'NULL' AND (json_type(_v_a065) = 'VARCHAR') THEN (_v_a065->>'$') END AS a065,
         CASE WHEN json_type(_v_a066) <> 'NULL' AND (json_type(_v_a066) = 'VARCHAR') THEN (_v_a066->>'$') END AS a066,
         CASE WHEN json_type(_v_a067) <> 'NULL' AND (json_type(_v_a067) = 'VARCHAR') THEN (_v_a067->>'$') END AS a067,
         CASE WHEN json_type(_v_a068) <> 'NULL' AND (json_type(_v_a068) = 'VARCHAR') THEN (_v_a068->>'$') END AS a068,
         CASE WHEN json_type(_v_a069) <> 'NULL' AND (json_type(_v_a069) = 'VARCHAR') THEN (_v_a069->>'$') END AS a069,
         CASE WHEN json_type(_v_a070) <> 'NULL' AND (json_type(_v_a070) = 'VARCHAR') THEN (_v_a070->>'$') END AS a070,
         CASE WHEN json_type(_v_a071) <> 'NULL' AND (json_type(_v_a071) = 'VARCHAR') THEN (_v_a071->>'$') END AS a071,
         CASE WHEN json_type(_v_a072) <> 'NULL' AND (json_type(_v_a072) = 'VARCHAR') THEN (_v_a072->>'$') END AS a072,
         CASE WHEN json_type(_v_a073) <> 'NULL' AND (json_type(_v_a073) = 'VARCHAR') THEN (_v_a073->>'$') END AS a073,
         CASE WHEN json_type(_v_a074) <> 'NULL' AND (json_type(_v_a074) = 'VARCHAR') THEN (_v_a074->>'$') END AS a074,
         CASE WHEN json_type(_v_a075) <> 'NULL' AND (json_type(_v_a075) = 'VARCHAR') THEN (_v_a075->>'$') END AS a075,
         CASE WHEN json_type(_v_a076) <> 'NULL' AND (json_type(_v_a076) = 'VARCHAR') THEN (_v_a076->>'$') END AS a076,
         CASE WHEN json_type(_v_a077) <> 'NULL' AND (json_type(_v_a077) = 'VARCHAR') THEN (_v_a077->>'$') END AS a077,
         CASE WHEN json_type(_v_a078) <> 'NULL' AND (json_type(_v_a078) = 'VARCHAR') THEN (_v_a078->>'$') END AS a078,
         CASE WHEN json_type(_v_a079) <> 'NULL' AND (json_type(_v_a079) = 'VARCHAR') THEN (_v_a079->>'$') END AS a079,
         CASE WHEN json_type(_v_a080) <> 'NULL' AND (json_type(_v_a080) = 'VARCHAR') THEN (_v_a080->>'$') END AS a080,
         CASE WHEN json_type(_v_a081) <> 'NULL' AND (json_type(_v_a081) = 'VARCHAR') THEN (_v_a081->>'$') END AS a081,
         CASE WHEN json_type(_v_a082) <> 'NULL' AND (json_type(_v_a082) = 'VARCHAR') THEN (_v_a082->>'$') END AS a082,
         CASE WHEN json_type(_v_a083) <> 'NULL' AND (json_type(_v_a083) = 'VARCHAR') THEN (_v_a083->>'$') END AS a083,
         CASE WHEN json_type(_v_a084) <> 'NULL' AND (json_type(_v_a084) = 'VARCHAR') THEN (_v_a084->>'$') END AS a084,
         CASE WHEN json_type(_v_a085) <> 'NULL' AND (json_type(_v_a085) = 'VARCHAR') THEN (_v_a085->>'$') END AS a085,
         CASE WHEN json_type(_v_a086) <> 'NULL' AND (json_type(_v_a086) = 'VARCHAR') THEN (_v_a086->>'$') END AS a086,
         CASE WHEN json_type(_v_a087) <> 'NULL' AND (json_type(_v_a087) = 'VARCHAR') THEN (_v_a087->>'$') END AS a087,
         CASE WHEN json_type(_v_a088) <> 'NULL' AND (json_type(_v_a088) = 'VARCHAR') THEN (_v_a088->>'$') END AS a088,
         CASE WHEN json_type(_v_a089) <> 'NULL' AND (json_type(_v_a089) = 'VARCHAR') THEN (_v_a089->>'$') END AS a089,
         CASE WHEN json_type(_v_a090) <> 'NULL' AND (json_type(_v_a090) = 'VARCHAR') THEN (_v_a090->>'$') END AS a090,
         CASE WHEN json_type(_v_a091) <> 'NULL' AND (json_type(_v_a091) = 'VARCHAR') THEN (_v_a091->>'$') END AS a091,
         CASE WHEN json_type(_v_a092) <> 'NULL' AND (json_type(_v_a092) = 'VARCHAR') THEN (_v_a092->>'$') END AS a092,
         CASE WHEN json_type(_v_a093) <> 'NULL' AND (json_type(_v_a093) = 'VARCHAR') THEN (_v_a093->>'$') END AS a093,
         CASE WHEN json_type(_v_a094) <> 'NULL' AND (json_type(_v_a094) = 'VARCHAR') THEN (_v_a094->>'$') END AS a094,
         CASE WHEN json_type(_v_a095) <> 'NULL' AND (json_type(_v_a095) = 'VARCHAR') THEN (_v_a095->>'$') END AS a095,
         CASE WHEN json_type(_v_a096) <> 'NULL' AND (json_type(_v_a096) = 'VARCHAR') THEN (_v_a096->>'$') END AS a096,
         CASE WHEN json_type(_v_a097) <> 'NULL' AND (json_type(_v_a097) = 'VARCHAR') THEN (_v_a097->>'$') END AS a097,
         CASE WHEN json_type(_v_a098) <> 'NULL' AND (json_type(_v_a098) = 'VARCHAR') THEN (_v_a098->>'$') END AS a098,
         CASE WHEN json_type(_v_a099) <> 'NULL' AND (json_type(_v_a099) = 'VARCHAR') THEN (_v_a099->>'$') END AS a099,
         CASE WHEN json_type(_v_a100) <> 'NULL' AND (json_type(_v_a100) = 'VARCHAR') THEN (_v_a100->>'$') END AS a100,
         CASE WHEN json_type(_v_a101) <> 'NULL' AND (json_type(_v_a101) = 'VARCHAR') THEN (_v_a101->>'$') END AS a101,
         CASE WHEN json_type(_v_a102) <> 'NULL' AND (json_type(_v_a102) = 'VARCHAR') THEN (_v_a102->>'$') END AS a102,
         CASE WHEN json_type(_v_a103) <> 'NULL' AND (json_type(_v_a103) = 'VARCHAR') THEN (_v_a103->>'$') END AS a103,
         CASE WHEN json_type(_v_a104) <> 'NULL' AND (json_type(_v_a104) = 'VARCHAR') THEN (_v_a104->>'$') END AS a104,
         CASE WHEN json_type(_v_a105) <> 'NULL' AND (json_type(_v_a105) = 'VARCHAR') THEN (_v_a105->>'$') END AS a105,
         CASE WHEN json_type(_v_a106) <> 'NULL' AND (json_type(_v_a106) = 'VARCHAR') THEN (_v_a106->>'$') END AS a106,
         CASE WHEN json_type(_v_a107) <> 'NULL' AND (json_type(_v_a107) = 'VARCHAR') THEN (_v_a107->>'$') END AS a107,
         CASE WHEN json_type(_v_a108) <> 'NULL' AND (json_type(_v_a108) = 'VARCHAR') THEN (_v_a108->>'$') END AS a108,
         CASE WHEN json_type(_v_a109) <> 'NULL' AND (json_type(_v_a109) = 'VARCHAR') THEN (_v_a109->>'$') END AS a109,
         CASE WHEN json_type(_v_a110) <> 'NULL' AND (json_type(_v_a110) = 'VARCHAR') THEN (_v_a110->>'$') END AS a110,
         CASE WHEN json_type(_v_a111) <> 'NULL' AND (json_type(_v_a111) = 'VARCHAR') THEN (_v_a111->>'$') END AS a111,
         CASE WHEN json_type(_v_a112) <> 'NULL' AND (json_type(_v_a112) = 'VARCHAR') THEN (_v_a112->>'$') END AS a112,
         CASE WHEN json_type(_v_a113) <> 'NULL' AND (json_type(_v_a113) = 'VARCHAR') THEN (_v_a113->>'$') END AS a113,
         CASE WHEN json_type(_v_a114) <> 'NULL' AND (json_type(_v_a114) = 'VARCHAR') THEN (_v_a114->>'$') END AS a114,
         CASE WHEN json_type(_v_a115) <> 'NULL' AND (json_type(_v_a115) = 'VARCHAR') THEN (_v_a115->>'$') END AS a115,
         CASE WHEN json_type(_v_a116) <> 'NULL' AND (json_type(_v_a116) = 'VARCHAR') THEN (_v_a116->>'$') END AS a116,
         CASE WHEN json_type(_v_a117) <> 'NULL' AND (json_type(_v_a117) = 'VARCHAR') THEN (_v_a117->>'$') END AS a117,
         CASE WHEN json_type(_v_a118) <> 'NULL' AND (json_type(_v_a118) = 'VARCHAR') THEN (_v_a118->>'$') END AS a118,
         CASE WHEN json_type(_v_a119) <> 'NULL' AND (json_type(_v_a119) = 'VARCHAR') THEN (_v_a119->>'$') END AS a119,
         CASE WHEN json_type(_v_a120) <> 'NULL' AND (json_type(_v_a120) = 'VARCHAR') THEN (_v_a120->>'$') END AS a120,
         CASE WHEN json_type(_v_a121) <> 'NULL' AND (json_type(_v_a121) = 'VARCHAR') THEN (_v_a121->>'$') END AS a121,
         CASE WHEN json_type(_v_a122) <> 'NULL' AND (json_type(_v_a122) = 'VARCHAR') THEN (_v_a122->>'$') END AS a122,
         CASE WHEN json_type(_v_a123) <> 'NULL' AND (json_type(_v_a123) = 'VARCHAR') THEN (_v_a123->>'$') END AS a123,
         CASE WHEN json_type(_v_a124) <> 'NULL' AND (json_type(_v_a124) = 'VARCHAR') THEN (_v_a124->>'$') END AS a124,
         CASE WHEN json_type(_v_a125) <> 'NULL' AND (json_type(_v_a125) = 'VARCHAR') THEN (_v_a125->>'$') END AS a125,
         CASE WHEN json_type(_v_a126) <> 'NULL' AND (json_type(_v_a126) = 'VARCHAR') THEN (_v_a126->>'$') END AS a126,
         CASE WHEN json_type(_v_a127) <> 'NULL' AND (json_type(_v_a127) = 'VARCHAR') THEN (_v_a127->>'$') END AS a127,
         CASE WHEN json_type(_v_a128) <> 'NULL' AND (json_type(_v_a128) = 'VARCHAR') THEN (_v_a128->>'$') END AS a128,
         CASE WHEN json_type(_v_a129) <> 'NULL' AND (json_type(_v_a129) = 'VARCHAR') THEN (_v_a129->>'$') END AS a129,
         CASE WHEN json_type(_v_a130) <> 'NULL' AND (json_type(_v_a130) = 'VARCHAR') THEN (_v_a130->>'$') END AS a130,
         CASE WHEN json_type(_v_a131) <> 'NULL' AND (json_type(_v_a131) = 'VARCHAR') THEN (_v_a131->>'$') END AS a131,
         CASE WHEN json_type(_v_a132) <> 'NULL' AND (json_type(_v_a132) = 'VARCHAR') THEN (_v_a132->>'$') END AS a132,
         CASE WHEN json_type(_v_a133) <> 'NULL' AND (json_type(_v_a133) = 'VARCHAR') THEN (_v_a133->>'$') END AS a133,
         CASE WHEN json_type(_v_a134) <> 'NULL' AND (json_type(_v_a134) = 'VARCHAR') THEN (_v_a134->>'$') END AS a134,
         CASE WHEN json_type(_v_a135) <> 'NULL' AND (json_type(_v_a135) = 'VARCHAR') THEN (_v_a135->>'$') END AS a135,
         CASE WHEN json_type(_v_a136) <> 'NULL' AND (json_type(_v_a136) = 'VARCHAR') THEN (_v_a136->>'$') END AS a136,
         CASE WHEN json_type(_v_a137) <> 'NULL' AND (json_type(_v_a137) = 'VARCHAR') THEN (_v_a137->>'$') END AS a137,
         CASE WHEN json_type(_v_a138) <> 'NULL' AND (json_type(_v_a138) = 'VARCHAR') THEN (_v_a138->>'$') END AS a138,
         CASE WHEN json_type(_v_a139) <> 'NULL' AND (json_type(_v_a139) = 'VARCHAR') THEN (_v_a139->>'$') END AS a139,
         CASE WHEN json_type(_v_a140) <> 'NULL' AND (json_type(_v_a140) = 'VARCHAR') THEN (_v_a140->>'$') END AS a140,
         CASE WHEN json_type(_v_a141) <> 'NULL' AND (json_type(_v_a141) = 'VARCHAR') THEN (_v_a141->>'$') END AS a141,
         CASE WHEN json_type(_v_a142) <> 'NULL' AND (json_type(_v_a142) = 'VARCHAR') THEN (_v_a142->>'$') END AS a142,
         CASE WHEN json_type(_v_a143) <> 'NULL' AND (json_type(_v_a143) = 'VARCHAR') THEN (_v_a143->>'$') END AS a143,
         CASE WHEN json_type(_v_a144) <> 'NULL' AND (json_type(_v_a144) = 'VARCHAR') THEN (_v_a144->>'$') END AS a144,
         CASE WHEN json_type(_v_a145) <> 'NULL' AND (json_type(_v_a145) = 'VARCHAR') THEN (_v_a145->>'$') END AS a145,
         CASE WHEN json_type(_v_a146) <> 'NULL' AND (json_type(_v_a146) = 'VARCHAR') THEN (_v_a146->>'$') END AS a146,
         CASE WHEN json_type(_v_a147) <> 'NULL' AND (json_type(_v_a147) = 'VARCHAR') THEN (_v_a147->>'$') END AS a147,
         CASE WHEN json_type(_v_a148) <> 'NULL' AND (json_type(_v_a148) = 'VARCHAR') THEN (_v_a148->>'$') END AS a148,
         CASE WHEN json_type(_v_a149) <> 'NULL' AND (json_type(_v_a149) = 'VARCHAR') THEN (_v_a149->>'$') END AS a149,
         CASE WHEN json_type(_v_a150) <> 'NULL' AND (json_type(_v_a150) = 'VARCHAR') THEN (_v_a150->>'$') END AS a150
  FROM t_z1_v),
t_z2_k AS (
  SELECT topic, "partition", "offset", "timestamp", operation, data,
         len(list_distinct(list_transform(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END))) < len(json_keys(data)) AS collide,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'matnr') AS _k_matnr,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a151') AS _k_a151,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a152') AS _k_a152,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a153') AS _k_a153,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a154') AS _k_a154,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a155') AS _k_a155,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a156') AS _k_a156,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a157') AS _k_a157,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a158') AS _k_a158,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a159') AS _k_a159,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a160') AS _k_a160,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a161') AS _k_a161,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a162') AS _k_a162,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a163') AS _k_a163,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a164') AS _k_a164,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a165') AS _k_a165,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a166') AS _k_a166,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a167') AS _k_a167,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a168') AS _k_a168,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a169') AS _k_a169,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a170') AS _k_a170,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a171') AS _k_a171,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a172') AS _k_a172,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a173') AS _k_a173,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a174') AS _k_a174,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a175') AS _k_a175,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a176') AS _k_a176,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a177') AS _k_a177,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a178') AS _k_a178,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a179') AS _k_a179,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a180') AS _k_a180,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a181') AS _k_a181,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a182') AS _k_a182,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a183') AS _k_a183,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a184') AS _k_a184,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a185') AS _k_a185,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a186') AS _k_a186,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a187') AS _k_a187,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a188') AS _k_a188,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a189') AS _k_a189,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a190') AS _k_a190,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a191') AS _k_a191,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a192') AS _k_a192,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a193') AS _k_a193,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a194') AS _k_a194,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a195') AS _k_a195,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a196') AS _k_a196,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a197') AS _k_a197,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a198') AS _k_a198,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a199') AS _k_a199,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a200') AS _k_a200,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a201') AS _k_a201,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a202') AS _k_a202,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a203') AS _k_a203,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a204') AS _k_a204,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a205') AS _k_a205,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a206') AS _k_a206,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a207') AS _k_a207,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a208') AS _k_a208,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a209') AS _k_a209,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a210') AS _k_a210,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a211') AS _k_a211,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a212') AS _k_a212,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a213') AS _k_a213,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a214') AS _k_a214,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a215') AS _k_a215,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a216') AS _k_a216,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a217') AS _k_a217,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a218') AS _k_a218,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a219') AS _k_a219,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a220') AS _k_a220,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a221') AS _k_a221,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a222') AS _k_a222,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a223') AS _k_a223,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a224') AS _k_a224,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a225') AS _k_a225,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a226') AS _k_a226,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a227') AS _k_a227,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a228') AS _k_a228,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a229') AS _k_a229,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a230') AS _k_a230,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a231') AS _k_a231,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a232') AS _k_a232,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a233') AS _k_a233,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a234') AS _k_a234,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a235') AS _k_a235,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a236') AS _k_a236,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a237') AS _k_a237,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a238') AS _k_a238,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a239') AS _k_a239,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a240') AS _k_a240,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a241') AS _k_a241,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a242') AS _k_a242,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a243') AS _k_a243,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a244') AS _k_a244,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a245') AS _k_a245,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a246') AS _k_a246,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a247') AS _k_a247,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a248') AS _k_a248,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a249') AS _k_a249,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a250') AS _k_a250,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a251') AS _k_a251,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a252') AS _k_a252,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a253') AS _k_a253,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a254') AS _k_a254,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a255') AS _k_a255,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a256') AS _k_a256,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a257') AS _k_a257,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a258') AS _k_a258,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a259') AS _k_a259,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a260') AS _k_a260,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a261') AS _k_a261,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a262') AS _k_a262,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a263') AS _k_a263,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a264') AS _k_a264,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a265') AS _k_a265,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a266') AS _k_a266,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a267') AS _k_a267,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a268') AS _k_a268,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a269') AS _k_a269,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a270') AS _k_a270,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a271') AS _k_a271,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a272') AS _k_a272,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a273') AS _k_a273,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a274') AS _k_a274,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a275') AS _k_a275,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a276') AS _k_a276,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a277') AS _k_a277,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a278') AS _k_a278,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a279') AS _k_a279,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a280') AS _k_a280,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a281') AS _k_a281,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a282') AS _k_a282,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a283') AS _k_a283,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a284') AS _k_a284,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a285') AS _k_a285,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a286') AS _k_a286,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a287') AS _k_a287,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a288') AS _k_a288,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a289') AS _k_a289,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a290') AS _k_a290,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a291') AS _k_a291,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a292') AS _k_a292,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a293') AS _k_a293,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a294') AS _k_a294,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a295') AS _k_a295,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a296') AS _k_a296,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a297') AS _k_a297,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a298') AS _k_a298,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a299') AS _k_a299,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a300') AS _k_a300,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a301') AS _k_a301,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a302') AS _k_a302,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a303') AS _k_a303,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a304') AS _k_a304,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a305') AS _k_a305,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a306') AS _k_a306,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a307') AS _k_a307,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a308') AS _k_a308,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a309') AS _k_a309,
         list_filter(json_keys(data), lambda k: CASE WHEN starts_with(lower(k), '/') THEN replace(substr(lower(k), 2), '/', '_') ELSE lower(k) END = 'a310') AS _k_a310
  FROM routed WHERE rreason IS NULL AND tgt = 'mdata.zart_attr' AND n_keys > 296),
t_z2_v AS (
  SELECT topic, "partition", "offset", "timestamp", operation, collide,
         _k_matnr, _k_a151, _k_a152, _k_a153, _k_a154, _k_a155, _k_a156, _k_a157, _k_a158, _k_a159, _k_a160, _k_a161, _k_a162, _k_a163, _k_a164, _k_a165, _k_a166, _k_a167, _k_a168, _k_a169, _k_a170, _k_a171, _k_a172, _k_a173, _k_a174, _k_a175, _k_a176, _k_a177, _k_a178, _k_a179, _k_a180, _k_a181, _k_a182, _k_a183, _k_a184, _k_a185, _k_a186, _k_a187, _k_a188, _k_a189, _k_a190, _k_a191, _k_a192, _k_a193, _k_a194, _k_a195, _k_a196, _k_a197, _k_a198, _k_a199, _k_a200, _k_a201, _k_a202, _k_a203, _k_a204, _k_a205, _k_a206, _k_a207, _k_a208, _k_a209, _k_a210, _k_a211, _k_a212, _k_a213, _k_a214, _k_a215, _k_a216, _k_a217, _k_a218, _k_a219, _k_a220, _k_a221, _k_a222, _k_a223, _k_a224, _k_a225, _k_a226, _k_a227, _k_a228, _k_a229, _k_a230, _k_a231, _k_a232, _k_a233, _k_a234, _k_a235, _k_a236, _k_a237, _k_a238, _k_a239, _k_a240, _k_a241, _k_a242, _k_a243, _k_a244, _k_a245, _k_a246, _k_a247, _k_a248, _k_a249, _k_a250, _k_a251, _k_a252, _k_a253, _k_a254, _k_a255, _k_a256, _k_a257, _k_a258, _k_a259, _k_a260, _k_a261, _k_a262, _k_a263, _k_a264, _k_a265, _k_a266, _k_a267, _k_a268, _k_a269, _k_a270, _k_a271, _k_a272, _k_a273, _k_a274, _k_a275, _k_a276, _k_a277, _k_a278, _k_a279, _k_a280, _k_a281, _k_a282, _k_a283, _k_a284, _k_a285, _k_a286, _k_a287, _k_a288, _k_a289, _k_a290, _k_a291, _k_a292, _k_a293, _k_a294, _k_a295, _k_a296, _k_a297, _k_a298, _k_a299, _k_a300, _k_a301, _k_a302, _k_a303, _k_a304, _k_a305, _k_a306, _k_a307, _k_a308, _k_a309, _k_a310,
         CASE WHEN len(_k_matnr) > 0 THEN json_extract(data, '$."' || _k_matnr[1] || '"') END AS _v_matnr,
         CASE WHEN len(_k_a151) > 0 THEN json_extract(data, '$."' || _k_a151[1] || '"') END AS _v_a151,
         CASE WHEN len(_k_a152) > 0 THEN json_extract(data, '$."' || _k_a152[1] || '"') END AS _v_a152,
         CASE WHEN len(_k_a153) > 0 THEN json_extract(data, '$."' || _k_a153[1] || '"') END AS _v_a153,
         CASE WHEN len(_k_a154) > 0 THEN json_extract(data, '$."' || _k_a154[1] || '"') END AS _v_a154,
         CASE WHEN len(_k_a155) > 0 THEN json_extract(data, '$."' || _k_a155[1] || '"') END AS _v_a155,
         CASE WHEN len(_k_a156) > 0 THEN json_extract(data, '$."' || _k_a156[1] || '"') END AS _v_a156,
         CASE WHEN len(_k_a157) > 0 THEN json_extract(data, '$."' || _k_a157[1] || '"') END AS _v_a157,
         CASE WHEN len(_k_a158) > 0 THEN json_extract(data, '$."' || _k_a158[1] || '"') END AS _v_a158,
         CASE WHEN len(_k_a159) > 0 THEN json_extract(data, '$."' || _k_a159[1] || '"') END AS _v_a159,
         CASE WHEN len(_k_a160) > 0 THEN json_extract(data, '$."' || _k_a160[1] || '"') END AS _v_a160,
         CASE WHEN len(_k_a161) > 0 THEN json_extract(data, '$."' || _k_a161[1] || '"') END AS _v_a161,
         CASE WHEN len(_k_a162) > 0 THEN json_extract(data, '$."' || _k_a162[1] || '"') END AS _v_a162,
         CASE WHEN len(_k_a163) > 0 THEN json_extract(data, '$."' || _k_a163[1] || '"') END AS _v_a163,
         CASE WHEN len(_k_a164) > 0 THEN json_extract(data, '$."' || _k_a164[1] || '"') END AS _v_a164,
         CASE WHEN len(_k_a165) > 0 THEN json_extract(data, '$."' || _k_a165[1] || '"') END AS _v_a165,
         CASE WHEN len(_k_a166) > 0 THEN json_extract(data, '$."' || _k_a166[1] || '"') END AS _v_a166,
         CASE WHEN len(_k_a167) > 0 THEN json_extract(data, '$."' || _k_a167[1] || '"') END AS _v_a167,
         CASE WHEN len(_k_a168) > 0 THEN json_extract(data, '$."' || _k_a168[1] || '"') END AS _v_a168,
         CASE WHEN len(_k_a169) > 0 THEN json_extract(data, '$."' || _k_a169[1] || '"') END AS _v_a169,
         CASE WHEN len(_k_a170) > 0 THEN json_extract(data, '$."' || _k_a170[1] || '"') END AS _v_a170,
         CASE WHEN len(_k_a171) > 0 THEN json_extract(data, '$."' || _k_a171[1] || '"') END AS _v_a171,
         CASE WHEN len(_k_a172) > 0 THEN json_extract(data, '$."' || _k_a172[1] || '"') END AS _v_a172,
         CASE WHEN len(_k_a173) > 0 THEN json_extract(data, '$."' || _k_a173[1] || '"') END AS _v_a173,
         CASE WHEN len(_k_a174) > 0 THEN json_extract(data, '$."' || _k_a174[1] || '"') END AS _v_a174,
         CASE WHEN len(_k_a175) > 0 THEN json_extract(data, '$."' || _k_a175[1] || '"') END AS _v_a175,
         CASE WHEN len(_k_a176) > 0 THEN json_extract(data, '$."' || _k_a176[1] || '"') END AS _v_a176,
         CASE WHEN len(_k_a177) > 0 THEN json_extract(data, '$."' || _k_a177[1] || '"') END AS _v_a177,
         CASE WHEN len(_k_a178) > 0 THEN json_extract(data, '$."' || _k_a178[1] || '"') END AS _v_a178,
         CASE WHEN len(_k_a179) > 0 THEN json_extract(data, '$."' || _k_a179[1] || '"') END AS _v_a179,
         CASE WHEN len(_k_a180) > 0 THEN json_extract(data, '$."' || _k_a180[1] || '"') END AS _v_a180,
         CASE WHEN len(_k_a181) > 0 THEN json_extract(data, '$."' || _k_a181[1] || '"') END AS _v_a181,
         CASE WHEN len(_k_a182) > 0 THEN json_extract(data, '$."' || _k_a182[1] || '"') END AS _v_a182,
         CASE WHEN len(_k_a183) > 0 THEN json_extract(data, '$."' || _k_a183[1] || '"') END AS _v_a183,
         CASE WHEN len(_k_a184) > 0 THEN json_extract(data, '$."' || _k_a184[1] || '"') END AS _v_a184,
         CASE WHEN len(_k_a185) > 0 THEN json_extract(data, '$."' || _k_a185[1] || '"') END AS _v_a185,
         CASE WHEN len(_k_a186) > 0 THEN json_extract(data, '$."' || _k_a186[1] || '"') END AS _v_a186,
         CASE WHEN len(_k_a187) > 0 THEN json_extract(data, '$."' || _k_a187[1] || '"') END AS _v_a187,
         CASE WHEN len(_k_a188) > 0 THEN json_extract(data, '$."' || _k_a188[1] || '"') END AS _v_a188,
         CASE WHEN len(_k_a189) > 0 THEN json_extract(data, '$."' || _k_a189[1] || '"') END AS _v_a189,
         CASE WHEN len(_k_a190) > 0 THEN json_extract(data, '$."' || _k_a190[1] || '"') END AS _v_a190,
         CASE WHEN len(_k_a191) > 0 THEN json_extract(data, '$."' || _k_a191[1] || '"') END AS _v_a191,
         CASE WHEN len(_k_a192) > 0 THEN json_extract(data, '$."' || _k_a192[1] || '"') END AS _v_a192,
         CASE WHEN len(_k_a193) > 0 THEN json_extract(data, '$."' || _k_a193[1] || '"') END AS _v_a193,
         CASE WHEN len(_k_a194) > 0 THEN json_extract(data, '$."' || _k_a194[1] || '"') END AS _v_a194,
         CASE WHEN len(_k_a195) > 0 THEN json_extract(data, '$."' || _k_a195[1] || '"') END AS _v_a195,
         CASE WHEN len(_k_a196) > 0 THEN json_extract(data, '$."' || _k_a196[1] || '"') END AS _v_a196,
         CASE WHEN len(_k_a197) > 0 THEN json_extract(data, '$."' || _k_a197[1] || '"') END AS _v_a197,
         CASE WHEN len(_k_a198) > 0 THEN json_extract(data, '$."' || _k_a198[1] || '"') END AS _v_a198,
         CASE WHEN len(_k_a199) > 0 THEN json_extract(data, '$."' || _k_a199[1] || '"') END AS _v_a199,
         CASE WHEN len(_k_a200) > 0 THEN json_extract(data, '$."' || _k_a200[1] || '"') END AS _v_a200,
         CASE WHEN len(_k_a201) > 0 THEN json_extract(data, '$."' || _k_a201[1] || '"') END AS _v_a201,
         CASE WHEN len(_k_a202) > 0 THEN json_extract(data, '$."' || _k_a202[1] || '"') END AS _v_a202,
         CASE WHEN len(_k_a203) > 0 THEN json_extract(data, '$."' || _k_a203[1] || '"') END AS _v_a203,
         CASE WHEN len(_k_a204) > 0 THEN json_extract(data, '$."' || _k_a204[1] || '"') END AS _v_a204,
         CASE WHEN len(_k_a205) > 0 THEN json_extract(data, '$."' || _k_a205[1] || '"') END AS _v_a205,
         CASE WHEN len(_k_a206) > 0 THEN json_extract(data, '$."' || _k_a206[1] || '"') END AS _v_a206,
         CASE WHEN len(_k_a207) > 0 THEN json_extract(data, '$."' || _k_a207[1] || '"') END AS _v_a207,
         CASE WHEN len(_k_a208) > 0 THEN json_extract(data, '$."' || _k_a208[1] || '"') END AS _v_a208,
         CASE WHEN len(_k_a209) > 0 THEN json_extract(data, '$."' || _k_a209[1] || '"') END AS _v_a209,
         CASE WHEN len(_k_a210) > 0 THEN json_extract(data, '$."' || _k_a210[1] || '"') END AS _v_a210,
         CASE WHEN len(_k_a211) > 0 THEN json_extract(data, '$."' || _k_a211[1] || '"') END AS _v_a211,
         CASE WHEN len(_k_a212) > 0 THEN json_extract(data, '$."' || _k_a212[1] || '"') END AS _v_a212,
         CASE WHEN len(_k_a213) > 0 THEN json_extract(data, '$."' || _k_a213[1] || '"') END AS _v_a213,
         CASE WHEN len(_k_a214) > 0 THEN json_extract(data, '$."' || _k_a214[1] || '"') END AS _v_a214,
         CASE WHEN len(_k_a215) > 0 THEN json_extract(data, '$."' || _k_a215[1] || '"') END AS _v_a215,
         CASE WHEN len(_k_a216) > 0 THEN json_extract(data, '$."' || _k_a216[1] || '"') END AS _v_a216,
         CASE WHEN len(_k_a217) > 0 THEN json_extract(data, '$."' || _k_a217[1] || '"') END AS _v_a217,
         CASE WHEN len(_k_a218) > 0 THEN json_extract(data, '$."' || _k_a218[1] || '"') END AS _v_a218,
         CASE WHEN len(_k_a219) > 0 THEN json_extract(data, '$."' || _k_a219[1] || '"') END AS _v_a219,
         CASE WHEN len(_k_a220) > 0 THEN json_extract(data, '$."' || _k_a220[1] || '"') END AS _v_a220,
         CASE WHEN len(_k_a221) > 0 THEN json_extract(data, '$."' || _k_a221[1] || '"') END AS _v_a221,
         CASE WHEN len(_k_a222) > 0 THEN json_extract(data, '$."' || _k_a222[1] || '"') END AS _v_a222,
         CASE WHEN len(_k_a223) > 0 THEN json_extract(data, '$."' || _k_a223[1] || '"') END AS _v_a223,
         CASE WHEN len(_k_a224) > 0 THEN json_extract(data, '$."' || _k_a224[1] || '"') END AS _v_a224,
         CASE WHEN len(_k_a225) > 0 THEN json_extract(data, '$."' || _k_a225[1] || '"') END AS _v_a225,
         CASE WHEN len(_k_a226) > 0 THEN json_extract(data, '$."' || _k_a226[1] || '"') END AS _v_a226,
         CASE WHEN len(_k_a227) > 0 THEN json_extract(data, '$."' || _k_a227[1] || '"') END AS _v_a227,
         CASE WHEN len(_k_a228) > 0 THEN json_extract(data, '$."' || _k_a228[1] || '"') END AS _v_a228,
         CASE WHEN len(_k_a229) > 0 THEN json_extract(data, '$."' || _k_a229[1] || '"') END AS _v_a229,
         CASE WHEN len(_k_a230) > 0 THEN json_extract(data, '$."' || _k_a230[1] || '"') END AS _v_a230,
         CASE WHEN len(_k_a231) > 0 THEN json_extract(data, '$."' || _k_a231[1] || '"') END AS _v_a231,
         CASE WHEN len(_k_a232) > 0 THEN json_extract(data, '$."' || _k_a232[1] || '"') END AS _v_a232,
         CASE WHEN len(_k_a233) > 0 THEN json_extract(data, '$."' || _k_a233[1] || '"') END AS _v_a233,
         CASE WHEN len(_k_a234) > 0 THEN json_extract(data, '$."' || _k_a234[1] || '"') END AS _v_a234,
         CASE WHEN len(_k_a235) > 0 THEN json_extract(data, '$."' || _k_a235[1] || '"') END AS _v_a235,
         CASE WHEN len(_k_a236) > 0 THEN json_extract(data, '$."' || _k_a236[1] || '"') END AS _v_a236,
         CASE WHEN len(_k_a237) > 0 THEN json_extract(data, '$."' || _k_a237[1] || '"') END AS _v_a237,
         CASE WHEN len(_k_a238) > 0 THEN json_extract(data, '$."' || _k_a238[1] || '"') END AS _v_a238,
         CASE WHEN len(_k_a239) > 0 THEN json_extract(data, '$."' || _k_a239[1] || '"') END AS _v_a239,
         CASE WHEN len(_k_a240) > 0 THEN json_extract(data, '$."' || _k_a240[1] || '"') END AS _v_a240,
         CASE WHEN len(_k_a241) > 0 THEN json_extract(data, '$."' || _k_a241[1] || '"') END AS _v_a241,
         CASE WHEN len(_k_a242) > 0 THEN json_extract(data, '$."' || _k_a242[1] || '"') END AS _v_a242,
         CASE WHEN len(_k_a243) > 0 THEN json_extract(data, '$."' || _k_a243[1] || '"') END AS _v_a243,
         CASE WHEN len(_k_a244) > 0 THEN json_extract(data, '$."' || _k_a244[1] || '"') END AS _v_a244,
         CASE WHEN len(_k_a245) > 0 THEN json_extract(data, '$."' || _k_a245[1] || '"') END AS _v_a245,
         CASE WHEN len(_k_a246) > 0 THEN json_extract(data, '$."' || _k_a246[1] || '"') END AS _v_a246,
         CASE WHEN len(_k_a247) > 0 THEN json_extract(data, '$."' || _k_a247[1] || '"') END AS _v_a247,
         CASE WHEN len(_k_a248) > 0 THEN json_extract(data, '$."' || _k_a248[1] || '"') END AS _v_a248,
         CASE WHEN len(_k_a249) > 0 THEN json_extract(data, '$."' || _k_a249[1] || '"') END AS _v_a249,
         CASE WHEN len(_k_a250) > 0 THEN json_extract(data, '$."' || _k_a250[1] || '"') END AS _v_a250,
         CASE WHEN len(_k_a251) > 0 THEN json_extract(data, '$."' || _k_a251[1] || '"') END AS _v_a251,
         CASE WHEN len(_k_a252) > 0 THEN json_extract(data, '$."' || _k_a252[1] || '"') END AS _v_a252,
         CASE WHEN len(_k_a253) > 0 THEN json_extract(data, '$."' || _k_a253[1] || '"') END AS _v_a253,
         CASE WHEN len(_k_a254) > 0 THEN json_extract(data, '$."' || _k_a254[1] || '"') END AS _v_a254,
         CASE WHEN len(_k_a255) > 0 THEN json_extract(data, '$."' || _k_a255[1] || '"') END AS _v_a255,
         CASE WHEN len(_k_a256) > 0 THEN json_extract(data, '$."' || _k_a256[1] || '"') END AS _v_a256,
         CASE WHEN len(_k_a257) > 0 THEN json_extract(data, '$."' || _k_a257[1] || '"') END AS _v_a257,
         CASE WHEN len(_k_a258) > 0 THEN json_extract(data, '$."' || _k_a258[1] || '"') END AS _v_a258,
         CASE WHEN len(_k_a259) > 0 THEN json_extract(data, '$."' || _k_a259[1] || '"') END AS _v_a259,
         CASE WHEN len(_k_a260) > 0 THEN json_extract(data, '$."' || _k_a260[1] || '"') END AS _v_a260,
         CASE WHEN len(_k_a261) > 0 THEN json_extract(data, '$."' || _k_a261[1] || '"') END AS _v_a261,
         CASE WHEN len(_k_a262) > 0 THEN json_extract(data, '$."' || _k_a262[1] || '"') END AS _v_a262,
         CASE WHEN len(_k_a263) > 0 THEN json_extract(data, '$."' || _k_a263[1] || '"') END AS _v_a263,
         CASE WHEN len(_k_a264) > 0 THEN json_extract(data, '$."' || _k_a264[1] || '"') END AS _v_a264,
         CASE WHEN len(_k_a265) > 0 THEN json_extract(data, '$."' || _k_a265[1] || '"') END AS _v_a265,
         CASE WHEN len(_k_a266) > 0 THEN json_extract(data, '$."' || _k_a266[1] || '"') END AS _v_a266,
         CASE WHEN len(_k_a267) > 0 THEN json_extract(data, '$."' || _k_a267[1] || '"') END AS _v_a267,
         CASE WHEN len(_k_a268) > 0 THEN json_extract(data, '$."' || _k_a268[1] || '"') END AS _v_a268,
         CASE WHEN len(_k_a269) > 0 THEN json_extract(data, '$."' || _k_a269[1] || '"') END AS _v_a269,
         CASE WHEN len(_k_a270) > 0 THEN json_extract(data, '$."' || _k_a270[1] || '"') END AS _v_a270,
         CASE WHEN len(_k_a271) > 0 THEN json_extract(data, '$."' || _k_a271[1] || '"') END AS _v_a271,
         CASE WHEN len(_k_a272) > 0 THEN json_extract(data, '$."' || _k_a272[1] || '"') END AS _v_a272,
         CASE WHEN len(_k_a273) > 0 THEN json_extract(data, '$."' || _k_a273[1] || '"') END AS _v_a273,
         CASE WHEN len(_k_a274) > 0 THEN json_extract(data, '$."' || _k_a274[1] || '"') END AS _v_a274,
         CASE WHEN len(_k_a275) > 0 THEN json_extract(data, '$."' || _k_a275[1] || '"') END AS _v_a275,
         CASE WHEN len(_k_a276) > 0 THEN json_extract(data, '$."' || _k_a276[1] || '"') END AS _v_a276,
         CASE WHEN len(_k_a277) > 0 THEN json_extract(data, '$."' || _k_a277[1] || '"') END AS _v_a277,
         CASE WHEN len(_k_a278) > 0 THEN json_extract(data, '$."' || _k_a278[1] || '"') END AS _v_a278,
         CASE WHEN len(_k_a279) > 0 THEN json_extract(data, '$."' || _k_a279[1] || '"') END AS _v_a279,
         CASE WHEN len(_k_a280) > 0 THEN json_extract(data, '$."' || _k_a280[1] || '"') END AS _v_a280,
         CASE WHEN len(_k_a281) > 0 THEN json_extract(data, '$."' || _k_a281[1] || '"') END AS _v_a281,
         CASE WHEN len(_k_a282) > 0 THEN json_extract(data, '$."' || _k_a282[1] || '"') END AS _v_a282,
         CASE WHEN len(_k_a283) > 0 THEN json_extract(data, '$."' || _k_a283[1] || '"') END AS _v_a283,
         CASE WHEN len(_k_a284) > 0 THEN json_extract(data, '$."' || _k_a284[1] || '"') END AS _v_a284,
         CASE WHEN len(_k_a285) > 0 THEN json_extract(data, '$."' || _k_a285[1] || '"') END AS _v_a285,
         CASE WHEN len(_k_a286) > 0 THEN json_extract(data, '$."' || _k_a286[1] || '"') END AS _v_a286,
         CASE WHEN len(_k_a287) > 0 THEN json_extract(data, '$."' || _k_a287[1] || '"') END AS _v_a287,
         CASE WHEN len(_k_a288) > 0 THEN json_extract(data, '$."' || _k_a288[1] || '"') END AS _v_a288,
         CASE WHEN len(_k_a289) > 0 THEN json_extract(data, '$."' || _k_a289[1] || '"') END AS _v_a289,
         CASE WHEN len(_k_a290) > 0 THEN json_extract(data, '$."' || _k_a290[1] || '"') END AS _v_a290,
         CASE WHEN len(_k_a291) > 0 THEN json_extract(data, '$."' || _k_a291[1] || '"') END AS _v_a291,
         CASE WHEN len(_k_a292) > 0 THEN json_extract(data, '$."' || _k_a292[1] || '"') END AS _v_a292,
         CASE WHEN len(_k_a293) > 0 THEN json_extract(data, '$."' || _k_a293[1] || '"') END AS _v_a293,
         CASE WHEN len(_k_a294) > 0 THEN json_extract(data, '$."' || _k_a294[1] || '"') END AS _v_a294,
         CASE WHEN len(_k_a295) > 0 THEN json_extract(data, '$."' || _k_a295[1] || '"') END AS _v_a295,
         CASE WHEN len(_k_a296) > 0 THEN json_extract(data, '$."' || _k_a296[1] || '"') END AS _v_a296,
         CASE WHEN len(_k_a297) > 0 THEN json_extract(data, '$."' || _k_a297[1] || '"') END AS _v_a297,
         CASE WHEN len(_k_a298) > 0 THEN json_extract(data, '$."' || _k_a298[1] || '"') END AS _v_a298,
         CASE WHEN len(_k_a299) > 0 THEN json_extract(data, '$."' || _k_a299[1] || '"') END AS _v_a299,
         CASE WHEN len(_k_a300) > 0 THEN json_extract(data, '$."' || _k_a300[1] || '"') END AS _v_a300,
         CASE WHEN len(_k_a301) > 0 THEN json_extract(data, '$."' || _k_a301[1] || '"') END AS _v_a301,
         CASE WHEN len(_k_a302) > 0 THEN json_extract(data, '$."' || _k_a302[1] || '"') END AS _v_a302,
         CASE WHEN len(_k_a303) > 0 THEN json_extract(data, '$."' || _k_a303[1] || '"') END AS _v_a303,
         CASE WHEN len(_k_a304) > 0 THEN json_extract(data, '$."' || _k_a304[1] || '"') END AS _v_a304,
         CASE WHEN len(_k_a305) > 0 THEN json_extract(data, '$."' || _k_a305[1] || '"') END AS _v_a305,
         CASE WHEN len(_k_a306) > 0 THEN json_extract(data, '$."' || _k_a306[1] || '"') END AS _v_a306,
         CASE WHEN len(_k_a307) > 0 THEN json_extract(data, '$."' || _k_a307[1] || '"') END AS _v_a307,
         CASE WHEN len(_k_a308) > 0 THEN json_extract(data, '$."' || _k_a308[1] || '"') END AS _v_a308,
         CASE WHEN len(_k_a309) > 0 THEN json_extract(data, '$."' || _k_a309[1] || '"') END AS _v_a309,
         CASE WHEN len(_k_a310) > 0 THEN json_extract(data, '$."' || _k_a310[1] || '"') END AS _v_a310
  FROM t_z2_k),
t_z2 AS (
  SELECT topic, "partition", "offset", "timestamp", operation, 'mdata.zart_attr_t002' AS target, CASE WHEN collide THEN 'bad_type' WHEN len(_k_matnr) = 0 OR (operation <> 'delete' AND len(_k_a151) = 0) OR (operation <> 'delete' AND len(_k_a152) = 0) OR (operation <> 'delete' AND len(_k_a153) = 0) OR (operation <> 'delete' AND len(_k_a154) = 0) OR (operation <> 'delete' AND len(_k_a155) = 0) OR (operation <> 'delete' AND len(_k_a156) = 0) OR (operation <> 'delete' AND len(_k_a157) = 0) OR (operation <> 'delete' AND len(_k_a158) = 0) OR (operation <> 'delete' AND len(_k_a159) = 0) OR (operation <> 'delete' AND len(_k_a160) = 0) OR (operation <> 'delete' AND len(_k_a161) = 0) OR (operation <> 'delete' AND len(_k_a162) = 0) OR (operation <> 'delete' AND len(_k_a163) = 0) OR (operation <> 'delete' AND len(_k_a164) = 0) OR (operation <> 'delete' AND len(_k_a165) = 0) OR (operation <> 'delete' AND len(_k_a166) = 0) OR (operation <> 'delete' AND len(_k_a167) = 0) OR (operation <> 'delete' AND len(_k_a168) = 0) OR (operation <> 'delete' AND len(_k_a169) = 0) OR (operation <> 'delete' AND len(_k_a170) = 0) OR (operation <> 'delete' AND len(_k_a171) = 0) OR (operation <> 'delete' AND len(_k_a172) = 0) OR (operation <> 'delete' AND len(_k_a173) = 0) OR (operation <> 'delete' AND len(_k_a174) = 0) OR (operation <> 'delete' AND len(_k_a175) = 0) OR (operation <> 'delete' AND len(_k_a176) = 0) OR (operation <> 'delete' AND len(_k_a177) = 0) OR (operation <> 'delete' AND len(_k_a178) = 0) OR (operation <> 'delete' AND len(_k_a179) = 0) OR (operation <> 'delete' AND len(_k_a180) = 0) OR (operation <> 'delete' AND len(_k_a181) = 0) OR (operation <> 'delete' AND len(_k_a182) = 0) OR (operation <> 'delete' AND len(_k_a183) = 0) OR (operation <> 'delete' AND len(_k_a184) = 0) OR (operation <> 'delete' AND len(_k_a185) = 0) OR (operation <> 'delete' AND len(_k_a186) = 0) OR (operation <> 'delete' AND len(_k_a187) = 0) OR (operation <> 'delete' AND len(_k_a188) = 0) OR (operation <> 'delete' AND len(_k_a189) = 0) OR (operation <> 'delete' AND len(_k_a190) = 0) OR (operation <> 'delete' AND len(_k_a191) = 0) OR (operation <> 'delete' AND len(_k_a192) = 0) OR (operation <> 'delete' AND len(_k_a193) = 0) OR (operation <> 'delete' AND len(_k_a194) = 0) OR (operation <> 'delete' AND len(_k_a195) = 0) OR (operation <> 'delete' AND len(_k_a196) = 0) OR (operation <> 'delete' AND len(_k_a197) = 0) OR (operation <> 'delete' AND len(_k_a198) = 0) OR (operation <> 'delete' AND len(_k_a199) = 0) OR (operation <> 'delete' AND len(_k_a200) = 0) OR (operation <> 'delete' AND len(_k_a201) = 0) OR (operation <> 'delete' AND len(_k_a202) = 0) OR (operation <> 'delete' AND len(_k_a203) = 0) OR (operation <> 'delete' AND len(_k_a204) = 0) OR (operation <> 'delete' AND len(_k_a205) = 0) OR (operation <> 'delete' AND len(_k_a206) = 0) OR (operation <> 'delete' AND len(_k_a207) = 0) OR (operation <> 'delete' AND len(_k_a208) = 0) OR (operation <> 'delete' AND len(_k_a209) = 0) OR (operation <> 'delete' AND len(_k_a210) = 0) OR (operation <> 'delete' AND len(_k_a211) = 0) OR (operation <> 'delete' AND len(_k_a212) = 0) OR (operation <> 'delete' AND len(_k_a213) = 0) OR (operation <> 'delete' AND len(_k_a214) = 0) OR (operation <> 'delete' AND len(_k_a215) = 0) OR (operation <> 'delete' AND len(_k_a216) = 0) OR (operation <> 'delete' AND len(_k_a217) = 0) OR (operation <> 'delete' AND len(_k_a218) = 0) OR (operation <> 'delete' AND len(_k_a219) = 0) OR (operation <> 'delete' AND len(_k_a220) = 0) OR (operation <> 'delete' AND len(_k_a221) = 0) OR (operation <> 'delete' AND len(_k_a222) = 0) OR (operation <> 'delete' AND len(_k_a223) = 0) OR (operation <> 'delete' AND len(_k_a224) = 0) OR (operation <> 'delete' AND len(_k_a225) = 0) OR (operation <> 'delete' AND len(_k_a226) = 0) OR (operation <> 'delete' AND len(_k_a227) = 0) OR (operation <> 'delete' AND len(_k_a228) = 0) OR (operation <> 'delete' AND len(_k_a229) = 0) OR (operation <> 'delete' AND len(_k_a230) = 0) OR (operation <> 'delete' AND len(_k_a231) = 0) OR (operation <> 'delete' AND len(_k_a232) = 0) OR (operation <> 'delete' AND len(_k_a233) = 0) OR (operation <> 'delete' AND len(_k_a234) = 0) OR (operation <> 'delete' AND len(_k_a235) = 0) OR (operation <> 'delete' AND len(_k_a236) = 0) OR (operation <> 'delete' AND len(_k_a237) = 0) OR (operation <> 'delete' AND len(_k_a238) = 0) OR (operation <> 'delete' AND len(_k_a239) = 0) OR (operation <> 'delete' AND len(_k_a240) = 0) OR (operation <> 'delete' AND len(_k_a241) = 0) OR (operation <> 'delete' AND len(_k_a242) = 0) OR (operation <> 'delete' AND len(_k_a243) = 0) OR (operation <> 'delete' AND len(_k_a244) = 0) OR (operation <> 'delete' AND len(_k_a245) = 0) OR (operation <> 'delete' AND len(_k_a246) = 0) OR (operation <> 'delete' AND len(_k_a247) = 0) OR (operation <> 'delete' AND len(_k_a248) = 0) OR (operation <> 'delete' AND len(_k_a249) = 0) OR (operation <> 'delete' AND len(_k_a250) = 0) OR (operation <> 'delete' AND len(_k_a251) = 0) OR (operation <> 'delete' AND len(_k_a252) = 0) OR (operation <> 'delete' AND len(_k_a253) = 0) OR (operation <> 'delete' AND len(_k_a254) = 0) OR (operation <> 'delete' AND len(_k_a255) = 0) OR (operation <> 'delete' AND len(_k_a256) = 0) OR (operation <> 'delete' AND len(_k_a257) = 0) OR (operation <> 'delete' AND len(_k_a258) = 0) OR (operation <> 'delete' AND len(_k_a259) = 0) OR (operation <> 'delete' AND len(_k_a260) = 0) OR (operation <> 'delete' AND len(_k_a261) = 0) OR (operation <> 'delete' AND len(_k_a262) = 0) OR (operation <> 'delete' AND len(_k_a263) = 0) OR (operation <> 'delete' AND len(_k_a264) = 0) OR (operation <> 'delete' AND len(_k_a265) = 0) OR (operation <> 'delete' AND len(_k_a266) = 0) OR (operation <> 'delete' AND len(_k_a267) = 0) OR (operation <> 'delete' AND len(_k_a268) = 0) OR (operation <> 'delete' AND len(_k_a269) = 0) OR (operation <> 'delete' AND len(_k_a270) = 0) OR (operation <> 'delete' AND len(_k_a271) = 0) OR (operation <> 'delete' AND len(_k_a272) = 0) OR (operation <> 'delete' AND len(_k_a273) = 0) OR (operation <> 'delete' AND len(_k_a274) = 0) OR (operation <> 'delete' AND len(_k_a275) = 0) OR (operation <> 'delete' AND len(_k_a276) = 0) OR (operation <> 'delete' AND len(_k_a277) = 0) OR (operation <> 'delete' AND len(_k_a278) = 0) OR (operation <> 'delete' AND len(_k_a279) = 0) OR (operation <> 'delete' AND len(_k_a280) = 0) OR (operation <> 'delete' AND len(_k_a281) = 0) OR (operation <> 'delete' AND len(_k_a282) = 0) OR (operation <> 'delete' AND len(_k_a283) = 0) OR (operation <> 'delete' AND len(_k_a284) = 0) OR (operation <> 'delete' AND len(_k_a285) = 0) OR (operation <> 'delete' AND len(_k_a286) = 0) OR (operation <> 'delete' AND len(_k_a287) = 0) OR (operation <> 'delete' AND len(_k_a288) = 0) OR (operation <> 'delete' AND len(_k_a289) = 0) OR (operation <> 'delete' AND len(_k_a290) = 0) OR (operation <> 'delete' AND len(_k_a291) = 0) OR (operation <> 'delete' AND len(_k_a292) = 0) OR (operation <> 'delete' AND len(_k_a293) = 0) OR (operation <> 'delete' AND len(_k_a294) = 0) OR (operation <> 'delete' AND len(_k_a295) = 0) OR (operation <> 'delete' AND len(_k_a296) = 0) OR (operation <> 'delete' AND len(_k_a297) = 0) OR (operation <> 'delete' AND len(_k_a298) = 0) OR (operation <> 'delete' AND len(_k_a299) = 0) OR (operation <> 'delete' AND len(_k_a300) = 0) OR (operation <> 'delete' AND len(_k_a301) = 0) OR (operation <> 'delete' AND len(_k_a302) = 0) OR (operation <> 'delete' AND len(_k_a303) = 0) OR (operation <> 'delete' AND len(_k_a304) = 0) OR (operation <> 'delete' AND len(_k_a305) = 0) OR (operation <> 'delete' AND len(_k_a306) = 0) OR (operation <> 'delete' AND len(_k_a307) = 0) OR (operation <> 'delete' AND len(_k_a308) = 0) OR (operation <> 'delete' AND len(_k_a309) = 0) OR (operation <> 'delete' AND len(_k_a310) = 0) THEN 'missing_column' WHEN json_type(_v_matnr) = 'NULL' THEN 'null_key' WHEN NOT (json_type(_v_matnr) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a151) > 0 AND NOT json_type(_v_a151) = 'NULL' AND NOT (json_type(_v_a151) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a152) > 0 AND NOT json_type(_v_a152) = 'NULL' AND NOT (json_type(_v_a152) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a153) > 0 AND NOT json_type(_v_a153) = 'NULL' AND NOT (json_type(_v_a153) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a154) > 0 AND NOT json_type(_v_a154) = 'NULL' AND NOT (json_type(_v_a154) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a155) > 0 AND NOT json_type(_v_a155) = 'NULL' AND NOT (json_type(_v_a155) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a156) > 0 AND NOT json_type(_v_a156) = 'NULL' AND NOT (json_type(_v_a156) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a157) > 0 AND NOT json_type(_v_a157) = 'NULL' AND NOT (json_type(_v_a157) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a158) > 0 AND NOT json_type(_v_a158) = 'NULL' AND NOT (json_type(_v_a158) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a159) > 0 AND NOT json_type(_v_a159) = 'NULL' AND NOT (json_type(_v_a159) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a160) > 0 AND NOT json_type(_v_a160) = 'NULL' AND NOT (json_type(_v_a160) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a161) > 0 AND NOT json_type(_v_a161) = 'NULL' AND NOT (json_type(_v_a161) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a162) > 0 AND NOT json_type(_v_a162) = 'NULL' AND NOT (json_type(_v_a162) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a163) > 0 AND NOT json_type(_v_a163) = 'NULL' AND NOT (json_type(_v_a163) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a164) > 0 AND NOT json_type(_v_a164) = 'NULL' AND NOT (json_type(_v_a164) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a165) > 0 AND NOT json_type(_v_a165) = 'NULL' AND NOT (json_type(_v_a165) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a166) > 0 AND NOT json_type(_v_a166) = 'NULL' AND NOT (json_type(_v_a166) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a167) > 0 AND NOT json_type(_v_a167) = 'NULL' AND NOT (json_type(_v_a167) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a168) > 0 AND NOT json_type(_v_a168) = 'NULL' AND NOT (json_type(_v_a168) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a169) > 0 AND NOT json_type(_v_a169) = 'NULL' AND NOT (json_type(_v_a169) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a170) > 0 AND NOT json_type(_v_a170) = 'NULL' AND NOT (json_type(_v_a170) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a171) > 0 AND NOT json_type(_v_a171) = 'NULL' AND NOT (json_type(_v_a171) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a172) > 0 AND NOT json_type(_v_a172) = 'NULL' AND NOT (json_type(_v_a172) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a173) > 0 AND NOT json_type(_v_a173) = 'NULL' AND NOT (json_type(_v_a173) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a174) > 0 AND NOT json_type(_v_a174) = 'NULL' AND NOT (json_type(_v_a174) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a175) > 0 AND NOT json_type(_v_a175) = 'NULL' AND NOT (json_type(_v_a175) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a176) > 0 AND NOT json_type(_v_a176) = 'NULL' AND NOT (json_type(_v_a176) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a177) > 0 AND NOT json_type(_v_a177) = 'NULL' AND NOT (json_type(_v_a177) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a178) > 0 AND NOT json_type(_v_a178) = 'NULL' AND NOT (json_type(_v_a178) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a179) > 0 AND NOT json_type(_v_a179) = 'NULL' AND NOT (json_type(_v_a179) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a180) > 0 AND NOT json_type(_v_a180) = 'NULL' AND NOT (json_type(_v_a180) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a181) > 0 AND NOT json_type(_v_a181) = 'NULL' AND NOT (json_type(_v_a181) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a182) > 0 AND NOT json_type(_v_a182) = 'NULL' AND NOT (json_type(_v_a182) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a183) > 0 AND NOT json_type(_v_a183) = 'NULL' AND NOT (json_type(_v_a183) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a184) > 0 AND NOT json_type(_v_a184) = 'NULL' AND NOT (json_type(_v_a184) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a185) > 0 AND NOT json_type(_v_a185) = 'NULL' AND NOT (json_type(_v_a185) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a186) > 0 AND NOT json_type(_v_a186) = 'NULL' AND NOT (json_type(_v_a186) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a187) > 0 AND NOT json_type(_v_a187) = 'NULL' AND NOT (json_type(_v_a187) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a188) > 0 AND NOT json_type(_v_a188) = 'NULL' AND NOT (json_type(_v_a188) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a189) > 0 AND NOT json_type(_v_a189) = 'NULL' AND NOT (json_type(_v_a189) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a190) > 0 AND NOT json_type(_v_a190) = 'NULL' AND NOT (json_type(_v_a190) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a191) > 0 AND NOT json_type(_v_a191) = 'NULL' AND NOT (json_type(_v_a191) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a192) > 0 AND NOT json_type(_v_a192) = 'NULL' AND NOT (json_type(_v_a192) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a193) > 0 AND NOT json_type(_v_a193) = 'NULL' AND NOT (json_type(_v_a193) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a194) > 0 AND NOT json_type(_v_a194) = 'NULL' AND NOT (json_type(_v_a194) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a195) > 0 AND NOT json_type(_v_a195) = 'NULL' AND NOT (json_type(_v_a195) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a196) > 0 AND NOT json_type(_v_a196) = 'NULL' AND NOT (json_type(_v_a196) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a197) > 0 AND NOT json_type(_v_a197) = 'NULL' AND NOT (json_type(_v_a197) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a198) > 0 AND NOT json_type(_v_a198) = 'NULL' AND NOT (json_type(_v_a198) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a199) > 0 AND NOT json_type(_v_a199) = 'NULL' AND NOT (json_type(_v_a199) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a200) > 0 AND NOT json_type(_v_a200) = 'NULL' AND NOT (json_type(_v_a200) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a201) > 0 AND NOT json_type(_v_a201) = 'NULL' AND NOT (json_type(_v_a201) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a202) > 0 AND NOT json_type(_v_a202) = 'NULL' AND NOT (json_type(_v_a202) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a203) > 0 AND NOT json_type(_v_a203) = 'NULL' AND NOT (json_type(_v_a203) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a204) > 0 AND NOT json_type(_v_a204) = 'NULL' AND NOT (json_type(_v_a204) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a205) > 0 AND NOT json_type(_v_a205) = 'NULL' AND NOT (json_type(_v_a205) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a206) > 0 AND NOT json_type(_v_a206) = 'NULL' AND NOT (json_type(_v_a206) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a207) > 0 AND NOT json_type(_v_a207) = 'NULL' AND NOT (json_type(_v_a207) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a208) > 0 AND NOT json_type(_v_a208) = 'NULL' AND NOT (json_type(_v_a208) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a209) > 0 AND NOT json_type(_v_a209) = 'NULL' AND NOT (json_type(_v_a209) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a210) > 0 AND NOT json_type(_v_a210) = 'NULL' AND NOT (json_type(_v_a210) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a211) > 0 AND NOT json_type(_v_a211) = 'NULL' AND NOT (json_type(_v_a211) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a212) > 0 AND NOT json_type(_v_a212) = 'NULL' AND NOT (json_type(_v_a212) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a213) > 0 AND NOT json_type(_v_a213) = 'NULL' AND NOT (json_type(_v_a213) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a214) > 0 AND NOT json_type(_v_a214) = 'NULL' AND NOT (json_type(_v_a214) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a215) > 0 AND NOT json_type(_v_a215) = 'NULL' AND NOT (json_type(_v_a215) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a216) > 0 AND NOT json_type(_v_a216) = 'NULL' AND NOT (json_type(_v_a216) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a217) > 0 AND NOT json_type(_v_a217) = 'NULL' AND NOT (json_type(_v_a217) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a218) > 0 AND NOT json_type(_v_a218) = 'NULL' AND NOT (json_type(_v_a218) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a219) > 0 AND NOT json_type(_v_a219) = 'NULL' AND NOT (json_type(_v_a219) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a220) > 0 AND NOT json_type(_v_a220) = 'NULL' AND NOT (json_type(_v_a220) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a221) > 0 AND NOT json_type(_v_a221) = 'NULL' AND NOT (json_type(_v_a221) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a222) > 0 AND NOT json_type(_v_a222) = 'NULL' AND NOT (json_type(_v_a222) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a223) > 0 AND NOT json_type(_v_a223) = 'NULL' AND NOT (json_type(_v_a223) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a224) > 0 AND NOT json_type(_v_a224) = 'NULL' AND NOT (json_type(_v_a224) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a225) > 0 AND NOT json_type(_v_a225) = 'NULL' AND NOT (json_type(_v_a225) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a226) > 0 AND NOT json_type(_v_a226) = 'NULL' AND NOT (json_type(_v_a226) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a227) > 0 AND NOT json_type(_v_a227) = 'NULL' AND NOT (json_type(_v_a227) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a228) > 0 AND NOT json_type(_v_a228) = 'NULL' AND NOT (json_type(_v_a228) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a229) > 0 AND NOT json_type(_v_a229) = 'NULL' AND NOT (json_type(_v_a229) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a230) > 0 AND NOT json_type(_v_a230) = 'NULL' AND NOT (json_type(_v_a230) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a231) > 0 AND NOT json_type(_v_a231) = 'NULL' AND NOT (json_type(_v_a231) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a232) > 0 AND NOT json_type(_v_a232) = 'NULL' AND NOT (json_type(_v_a232) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a233) > 0 AND NOT json_type(_v_a233) = 'NULL' AND NOT (json_type(_v_a233) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a234) > 0 AND NOT json_type(_v_a234) = 'NULL' AND NOT (json_type(_v_a234) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a235) > 0 AND NOT json_type(_v_a235) = 'NULL' AND NOT (json_type(_v_a235) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a236) > 0 AND NOT json_type(_v_a236) = 'NULL' AND NOT (json_type(_v_a236) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a237) > 0 AND NOT json_type(_v_a237) = 'NULL' AND NOT (json_type(_v_a237) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a238) > 0 AND NOT json_type(_v_a238) = 'NULL' AND NOT (json_type(_v_a238) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a239) > 0 AND NOT json_type(_v_a239) = 'NULL' AND NOT (json_type(_v_a239) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a240) > 0 AND NOT json_type(_v_a240) = 'NULL' AND NOT (json_type(_v_a240) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a241) > 0 AND NOT json_type(_v_a241) = 'NULL' AND NOT (json_type(_v_a241) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a242) > 0 AND NOT json_type(_v_a242) = 'NULL' AND NOT (json_type(_v_a242) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a243) > 0 AND NOT json_type(_v_a243) = 'NULL' AND NOT (json_type(_v_a243) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a244) > 0 AND NOT json_type(_v_a244) = 'NULL' AND NOT (json_type(_v_a244) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a245) > 0 AND NOT json_type(_v_a245) = 'NULL' AND NOT (json_type(_v_a245) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a246) > 0 AND NOT json_type(_v_a246) = 'NULL' AND NOT (json_type(_v_a246) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a247) > 0 AND NOT json_type(_v_a247) = 'NULL' AND NOT (json_type(_v_a247) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a248) > 0 AND NOT json_type(_v_a248) = 'NULL' AND NOT (json_type(_v_a248) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a249) > 0 AND NOT json_type(_v_a249) = 'NULL' AND NOT (json_type(_v_a249) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a250) > 0 AND NOT json_type(_v_a250) = 'NULL' AND NOT (json_type(_v_a250) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a251) > 0 AND NOT json_type(_v_a251) = 'NULL' AND NOT (json_type(_v_a251) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a252) > 0 AND NOT json_type(_v_a252) = 'NULL' AND NOT (json_type(_v_a252) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a253) > 0 AND NOT json_type(_v_a253) = 'NULL' AND NOT (json_type(_v_a253) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a254) > 0 AND NOT json_type(_v_a254) = 'NULL' AND NOT (json_type(_v_a254) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a255) > 0 AND NOT json_type(_v_a255) = 'NULL' AND NOT (json_type(_v_a255) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a256) > 0 AND NOT json_type(_v_a256) = 'NULL' AND NOT (json_type(_v_a256) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a257) > 0 AND NOT json_type(_v_a257) = 'NULL' AND NOT (json_type(_v_a257) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a258) > 0 AND NOT json_type(_v_a258) = 'NULL' AND NOT (json_type(_v_a258) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a259) > 0 AND NOT json_type(_v_a259) = 'NULL' AND NOT (json_type(_v_a259) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a260) > 0 AND NOT json_type(_v_a260) = 'NULL' AND NOT (json_type(_v_a260) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a261) > 0 AND NOT json_type(_v_a261) = 'NULL' AND NOT (json_type(_v_a261) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a262) > 0 AND NOT json_type(_v_a262) = 'NULL' AND NOT (json_type(_v_a262) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a263) > 0 AND NOT json_type(_v_a263) = 'NULL' AND NOT (json_type(_v_a263) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a264) > 0 AND NOT json_type(_v_a264) = 'NULL' AND NOT (json_type(_v_a264) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a265) > 0 AND NOT json_type(_v_a265) = 'NULL' AND NOT (json_type(_v_a265) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a266) > 0 AND NOT json_type(_v_a266) = 'NULL' AND NOT (json_type(_v_a266) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a267) > 0 AND NOT json_type(_v_a267) = 'NULL' AND NOT (json_type(_v_a267) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a268) > 0 AND NOT json_type(_v_a268) = 'NULL' AND NOT (json_type(_v_a268) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a269) > 0 AND NOT json_type(_v_a269) = 'NULL' AND NOT (json_type(_v_a269) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a270) > 0 AND NOT json_type(_v_a270) = 'NULL' AND NOT (json_type(_v_a270) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a271) > 0 AND NOT json_type(_v_a271) = 'NULL' AND NOT (json_type(_v_a271) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a272) > 0 AND NOT json_type(_v_a272) = 'NULL' AND NOT (json_type(_v_a272) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a273) > 0 AND NOT json_type(_v_a273) = 'NULL' AND NOT (json_type(_v_a273) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a274) > 0 AND NOT json_type(_v_a274) = 'NULL' AND NOT (json_type(_v_a274) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a275) > 0 AND NOT json_type(_v_a275) = 'NULL' AND NOT (json_type(_v_a275) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a276) > 0 AND NOT json_type(_v_a276) = 'NULL' AND NOT (json_type(_v_a276) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a277) > 0 AND NOT json_type(_v_a277) = 'NULL' AND NOT (json_type(_v_a277) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a278) > 0 AND NOT json_type(_v_a278) = 'NULL' AND NOT (json_type(_v_a278) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a279) > 0 AND NOT json_type(_v_a279) = 'NULL' AND NOT (json_type(_v_a279) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a280) > 0 AND NOT json_type(_v_a280) = 'NULL' AND NOT (json_type(_v_a280) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a281) > 0 AND NOT json_type(_v_a281) = 'NULL' AND NOT (json_type(_v_a281) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a282) > 0 AND NOT json_type(_v_a282) = 'NULL' AND NOT (json_type(_v_a282) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a283) > 0 AND NOT json_type(_v_a283) = 'NULL' AND NOT (json_type(_v_a283) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a284) > 0 AND NOT json_type(_v_a284) = 'NULL' AND NOT (json_type(_v_a284) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a285) > 0 AND NOT json_type(_v_a285) = 'NULL' AND NOT (json_type(_v_a285) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a286) > 0 AND NOT json_type(_v_a286) = 'NULL' AND NOT (json_type(_v_a286) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a287) > 0 AND NOT json_type(_v_a287) = 'NULL' AND NOT (json_type(_v_a287) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a288) > 0 AND NOT json_type(_v_a288) = 'NULL' AND NOT (json_type(_v_a288) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a289) > 0 AND NOT json_type(_v_a289) = 'NULL' AND NOT (json_type(_v_a289) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a290) > 0 AND NOT json_type(_v_a290) = 'NULL' AND NOT (json_type(_v_a290) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a291) > 0 AND NOT json_type(_v_a291) = 'NULL' AND NOT (json_type(_v_a291) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a292) > 0 AND NOT json_type(_v_a292) = 'NULL' AND NOT (json_type(_v_a292) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a293) > 0 AND NOT json_type(_v_a293) = 'NULL' AND NOT (json_type(_v_a293) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a294) > 0 AND NOT json_type(_v_a294) = 'NULL' AND NOT (json_type(_v_a294) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a295) > 0 AND NOT json_type(_v_a295) = 'NULL' AND NOT (json_type(_v_a295) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a296) > 0 AND NOT json_type(_v_a296) = 'NULL' AND NOT (json_type(_v_a296) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a297) > 0 AND NOT json_type(_v_a297) = 'NULL' AND NOT (json_type(_v_a297) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a298) > 0 AND NOT json_type(_v_a298) = 'NULL' AND NOT (json_type(_v_a298) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a299) > 0 AND NOT json_type(_v_a299) = 'NULL' AND NOT (json_type(_v_a299) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a300) > 0 AND NOT json_type(_v_a300) = 'NULL' AND NOT (json_type(_v_a300) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a301) > 0 AND NOT json_type(_v_a301) = 'NULL' AND NOT (json_type(_v_a301) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a302) > 0 AND NOT json_type(_v_a302) = 'NULL' AND NOT (json_type(_v_a302) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a303) > 0 AND NOT json_type(_v_a303) = 'NULL' AND NOT (json_type(_v_a303) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a304) > 0 AND NOT json_type(_v_a304) = 'NULL' AND NOT (json_type(_v_a304) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a305) > 0 AND NOT json_type(_v_a305) = 'NULL' AND NOT (json_type(_v_a305) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a306) > 0 AND NOT json_type(_v_a306) = 'NULL' AND NOT (json_type(_v_a306) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a307) > 0 AND NOT json_type(_v_a307) = 'NULL' AND NOT (json_type(_v_a307) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a308) > 0 AND NOT json_type(_v_a308) = 'NULL' AND NOT (json_type(_v_a308) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a309) > 0 AND NOT json_type(_v_a309) = 'NULL' AND NOT (json_type(_v_a309) = 'VARCHAR') THEN 'bad_type' WHEN operation <> 'delete' AND len(_k_a310) > 0 AND NOT json_type(_v_a310) = 'NULL' AND NOT (json_type(_v_a310) = 'VARCHAR') THEN 'bad_type' END AS reason,
         CASE WHEN json_type(_v_matnr) <> 'NULL' AND (json_type(_v_matnr) = 'VARCHAR') THEN (_v_matnr->>'$') END AS matnr,
         CASE WHEN json_type(_v_a151) <> 'NULL' AND (json_type(_v_a151) = 'VARCHAR') THEN (_v_a151->>'$') END AS a151,
         CASE WHEN json_type(_v_a152) <> 'NULL' AND (json_type(_v_a152) = 'VARCHAR') THEN (_v_a152->>'$') END AS a152,
         CASE WHEN json_type(_v_a153) <> 'NULL' AND (json_type(_v_a153) = 'VARCHAR') THEN (_v_a153->>'$') END AS a153,
         CASE WHEN json_type(_v_a154) <> 'NULL' AND (json_type(_v_a154) = 'VARCHAR') THEN (_v_a154->>'$') END AS a154,
         CASE WHEN json_type(_v_a155) <> 'NULL' AND (json_type(_v_a155) = 'VARCHAR') THEN (_v_a155->>'$') END AS a155,
         CASE WHEN json_type(_v_a156) <> 'NULL' AND (json_type(_v_a156) = 'VARCHAR') THEN (_v_a156->>'$') END AS a156,
         CASE WHEN json_type(_v_a157) <> 'NULL' AND (json_type(_v_a157) = 'VARCHAR') THEN (_v_a157->>'$') END AS a157,
         CASE WHEN json_type(_v_a158) <> 'NULL' AND (json_type(_v_a158) = 'VARCHAR') THEN (_v_a158->>'$') END AS a158,
         CASE WHEN json_type(_v_a159) <> 'NULL' AND (json_type(_v_a159) = 'VARCHAR') THEN (_v_a159->>'$') END AS a159,
         CASE WHEN json_type(_v_a160) <> 'NULL' AND (json_type(_v_a160) = 'VARCHAR') THEN (_v_a160->>'$') END AS a160,
         CASE WHEN json_type(_v_a161) <> 'NULL' AND (json_type(_v_a161) = 'VARCHAR') THEN (_v_a161->>'$') END AS a161,
         CASE WHEN json_type(_v_a162) <> 'NULL' AND (json_type(_v_a162) = 'VARCHAR') THEN (_v_a162->>'$') END AS a162,
         CASE WHEN json_type(_v_a163) <> 'NULL' AND (json_type(_v_a163) = 'VARCHAR') THEN (_v_a163->>'$') END AS a163,
         CASE WHEN json_type(_v_a164) <> 'NULL' AND (json_type(_v_a164) = 'VARCHAR') THEN (_v_a164->>'$') END AS a164,
         CASE WHEN json_type(_v_a165) <> 'NULL' AND (json_type(_v_a165) = 'VARCHAR') THEN (_v_a165->>'$') END AS a165,
         CASE WHEN json_type(_v_a166) <> 'NULL' AND (json_type(_v_a166) = 'VARCHAR') THEN (_v_a166->>'$') END AS a166,
         CASE WHEN json_type(_v_a167) <> 'NULL' AND (json_type(_v_a167) = 'VARCHAR') THEN (_v_a167->>'$') END AS a167,
         CASE WHEN json_type(_v_a168) <> 'NULL' AND (json_type(_v_a168) = 'VARCHAR') THEN (_v_a168->>'$') END AS a168,
         CASE WHEN json_type(_v_a169) <> 'NULL' AND (json_type(_v_a169) = 'VARCHAR') THEN (_v_a169->>'$') END AS a169,
         CASE WHEN json_type(_v_a170) <> 'NULL' AND (json_type(_v_a170) = 'VARCHAR') THEN (_v_a170->>'$') END AS a170,
         CASE WHEN json_type(_v_a171) <> 'NULL' AND (json_type(_v_a171) = 'VARCHAR') THEN (_v_a171->>'$') END AS a171,
         CASE WHEN json_type(_v_a172) <> 'NULL' AND (json_type(_v_a172) = 'VARCHAR') THEN (_v_a172->>'$') END AS a172,
         CASE WHEN json_type(_v_a173) <> 'NULL' AND (json_type(_v_a173) = 'VARCHAR') THEN (_v_a173->>'$') END AS a173,
         CASE WHEN json_type(_v_a174) <> 'NULL' AND (json_type(_v_a174) = 'VARCHAR') THEN (_v_a174->>'$') END AS a174,
         CASE WHEN json_type(_v_a175) <> 'NULL' AND (json_type(_v_a175) = 'VARCHAR') THEN (_v_a175->>'$') END AS a175,
         CASE WHEN json_type(_v_a176) <> 'NULL' AND (json_type(_v_a176) = 'VARCHAR') THEN (_v_a176->>'$') END AS a176,
         CASE WHEN json_type(_v_a177) <> 'NULL' AND (json_type(_v_a177) = 'VARCHAR') THEN (_v_a177->>'$') END AS a177,
         CASE WHEN json_type(_v_a178) <> 'NULL' AND (json_type(_v_a178) = 'VARCHAR') THEN (_v_a178->>'$') END AS a178,
         CASE WHEN json_type(_v_a179) <> 'NULL' AND (json_type(_v_a179) = 'VARCHAR') THEN (_v_a179->>'$') END AS a179,
         CASE WHEN json_type(_v_a180) <> 'NULL' AND (json_type(_v_a180) = 'VARCHAR') THEN (_v_a180->>'$') END AS a180,
         CASE WHEN json_type(_v_a181) <> 'NULL' AND (json_type(_v_a181) = 'VARCHAR') THEN (_v_a181->>'$') END AS a181,
         CASE WHEN json_type(_v_a182) <> 'NULL' AND (json_type(_v_a182) = 'VARCHAR') THEN (_v_a182->>'$') END AS a182,
         CASE WHEN json_type(_v_a183) <> 'NULL' AND (json_type(_v_a183) = 'VARCHAR') THEN (_v_a183->>'$') END AS a183,
         CASE WHEN json_type(_v_a184) <> 'NULL' AND (json_type(_v_a184) = 'VARCHAR') THEN (_v_a184->>'$') END AS a184,
         CASE WHEN json_type(_v_a185) <> 'NULL' AND (json_type(_v_a185) = 'VARCHAR') THEN (_v_a185->>'$') END AS a185,
         CASE WHEN json_type(_v_a186) <> 'NULL' AND (json_type(_v_a186) = 'VARCHAR') THEN (_v_a186->>'$') END AS a186,
         CASE WHEN json_type(_v_a187) <> 'NULL' AND (json_type(_v_a187) = 'VARCHAR') THEN (_v_a187->>'$') END AS a187,
         CASE WHEN json_type(_v_a188) <> 'NULL' AND (json_type(_v_a188) = 'VARCHAR') THEN (_v_a188->>'$') END AS a188,
         CASE WHEN json_type(_v_a189) <> 'NULL' AND (json_type(_v_a189) = 'VARCHAR') THEN (_v_a189->>'$') END AS a189,
         CASE WHEN json_type(_v_a190) <> 'NULL' AND (json_type(_v_a190) = 'VARCHAR') THEN (_v_a190->>'$') END AS a190,
         CASE WHEN json_type(_v_a191) <> 'NULL' AND (json_type(_v_a191) = 'VARCHAR') THEN (_v_a191->>'$') END AS a191,
         CASE WHEN json_type(_v_a192) <> 'NULL' AND (json_type(_v_a192) = 'VARCHAR') THEN (_v_a192->>'$') END AS a192,
         CASE WHEN json_type(_v_a193) <> 'NULL' AND (json_type(_v_a193) = 'VARCHAR') THEN (_v_a193->>'$') END AS a193,
         CASE WHEN json_type(_v_a194) <> 'NULL' AND (json_type(_v_a194) = 'VARCHAR') THEN (_v_a194->>'$') END AS a194,
         CASE WHEN json_type(_v_a195) <> 'NULL' AND (json_type(_v_a195) = 'VARCHAR') THEN (_v_a195->>'$') END AS a195,
         CASE WHEN json_type(_v_a196) <> 'NULL' AND (json_type(_v_a196) = 'VARCHAR') THEN (_v_a196->>'$') END AS a196,
         CASE WHEN json_type(_v_a197) <> 'NULL' AND (json_type(_v_a197) = 'VARCHAR') THEN (_v_a197->>'$') END AS a197,
         CASE WHEN json_type(_v_a198) <> 'NULL' AND (json_type(_v_a198) = 'VARCHAR') THEN (_v_a198->>'$') END AS a198,
         CASE WHEN json_type(_v_a199) <> 'NULL' AND (json_type(_v_a199) = 'VARCHAR') THEN (_v_a199->>'$') END AS a199,
         CASE WHEN json_type(_v_a200) <> 'NULL' AND (json_type(_v_a200) = 'VARCHAR') THEN (_v_a200->>'$') END AS a200,
         CASE WHEN json_type(_v_a201) <> 'NULL' AND (json_type(_v_a201) = 'VARCHAR') THEN (_v_a201->>'$') END AS a201,
         CASE WHEN json_type(_v_a202) <> 'NULL' AND (json_type(_v_a202) = 'VARCHAR') THEN (_v_a202->>'$') END AS a202,
         CASE WHEN json_type(_v_a203) <> 'NULL' AND (json_type(_v_a203) = 'VARCHAR') THEN (_v_a203->>'$') END AS a203,
         CASE WHEN json_type(_v_a204) <> 'NULL' AND (json_type(_v_a204) = 'VARCHAR') THEN (_v_a204->>'$') END AS a204,
         CASE WHEN json_type(_v_a205) <> 'NULL' AND (json_type(_v_a205) = 'VARCHAR') THEN (_v_a205->>'$') END AS a205,
         CASE WHEN json_type(_v_a206) <> 'NULL' AND (json_type(_v_a206) = 'VARCHAR') THEN (_v_a206->>'$') END AS a206,
         CASE WHEN json_type(_v_a207) <> 'NULL' AND (json_type(_v_a207) = 'VARCHAR') THEN (_v_a207->>'$') END AS a207,
         CASE WHEN json_type(_v_a208) <> 'NULL' AND (json_type(_v_a208) = 'VARCHAR') THEN (_v_a208->>'$') END AS a208,
         CASE WHEN json_type(_v_a209) <> 'NULL' AND (json_type(_v_a209) = 'VARCHAR') THEN (_v_a209->>'$') END AS a209,
         CASE WHEN json_type(_v_a210) <> 'NULL' AND (json_type(_v_a210) = 'VARCHAR') THEN (_v_a210->>'$') END AS a210,
         CASE WHEN json_type(_v_a211) <> 'NULL' AND (json_type(_v_a211) = 'VARCHAR') THEN (_v_a211->>'$') END AS a211,
         CASE WHEN json_type(_v_a212) <> 'NULL' AND (json_type(_v_a212) = 'VARCHAR') THEN (_v_a212->>'$') END AS a212,
         CASE WHEN json_type(_v_a213) <> 'NULL' AND (json_type(_v_a213) = 'VARCHAR') THEN (_v_a213->>'$') END AS a213,
         CASE WHEN json_type(_v_a214) <> 'NULL' AND (json_type(_v_a214) = 'VARCHAR') THEN (_v_a214->>'$') END AS a214,
         CASE WHEN json_type(_v_a215) <> 'NULL' AND (json_type(_v_a215) = 'VARCHAR') THEN (_v_a215->>'$') END AS a215,
         CASE WHEN json_type(_v_a216) <> 'NULL' AND (json_type(_v_a216) = 'VARCHAR') THEN (_v_a216->>'$') END AS a216,
         CASE WHEN json_type(_v_a217) <> 'NULL' AND (json_type(_v_a217) = 'VARCHAR') THEN (_v_a217->>'$') END AS a217,
         CASE WHEN json_type(_v_a218) <> 'NULL' AND (json_type(_v_a218) = 'VARCHAR') THEN (_v_a218->>'$') END AS a218,
         CASE WHEN json_type(_v_a219) <> 'NULL' AND (json_type(_v_a219) = 'VARCHAR') THEN (_v_a219->>'$') END AS a219,
         CASE WHEN json_type(_v_a220) <> 'NULL' AND (json_type(_v_a220) = 'VARCHAR') THEN (_v_a220->>'$') END AS a220,
         CASE WHEN json_type(_v_a221) <> 'NULL' AND (json_type(_v_a221) = 'VARCHAR') THEN (_v_a221->>'$') END AS a221,
         CASE WHEN json_type(_v_a222) <> 'NULL' AND (json_type(_v_a222) = 'VARCHAR') THEN (_v_a222->>'$') END AS a222,
         CASE WHEN json_type(_v_a223) <> 'NULL' AND (json_type(_v_a223) = 'VARCHAR') THEN (_v_a223->>'$') END AS a223,
         CASE WHEN json_type(_v_a224) <> 'NULL' AND (json_type(_v_a224) = 'VARCHAR') THEN (_v_a224->>'$') END AS a224,
         CASE WHEN json_type(_v_a225) <> 'NULL' AND (json_type(_v_a225) = 'VARCHAR') THEN (_v_a225->>'$') END AS a225,
         CASE WHEN json_type(_v_a226) <> 'NULL' AND (json_type(_v_a226) = 'VARCHAR') THEN (_v_a226->>'$') END AS a226,
         CASE WHEN json_type(_v_a227) <> 'NULL' AND (json_type(_v_a227) = 'VARCHAR') THEN (_v_a227->>'$') END AS a227,
         CASE WHEN json_type(_v_a228) <> 'NULL' AND (json_type(_v_a228) = 'VARCHAR') THEN (_v_a228->>'$') END AS a228,
         CASE WHEN json_type(_v_a229) <> 'NULL' AND (json_type(_v_a229) = 'VARCHAR') THEN (_v_a229->>'$') END AS a229,
         CASE WHEN json_type(_v_a230) <> 'NULL' AND (json_type(_v_a230) = 'VARCHAR') THEN (_v_a230->>'$') END AS a230,
         CASE WHEN json_type(_v_a231) <> 'NULL' AND (json_type(_v_a231) = 'VARCHAR') THEN (_v_a231->>'$') END AS a231,
         CASE WHEN json_type(_v_a232) <> 'NULL' AND (json_type(_v_a232) = 'VARCHAR') THEN (_v_a232->>'$') END AS a232,
         CASE WHEN json_type(_v_a233) <> 'NULL' AND (json_type(_v_a233) = 'VARCHAR') THEN (_v_a233->>'$') END AS a233,
         CASE WHEN json_type(_v_a234) <> 'NULL' AND (json_type(_v_a234) = 'VARCHAR') THEN (_v_a234->>'$') END AS a234,
         CASE WHEN json_type(_v_a235) <> 'NULL' AND (json_type(_v_a235) = 'VARCHAR') THEN (_v_a235->>'$') END AS a235,
         CASE WHEN json_type(_v_a236) <> 'NULL' AND (json_type(_v_a236) = 'VARCHAR') THEN (_v_a236->>'$') END AS a236,
         CASE WHEN json_type(_v_a237) <> 'NULL' AND (json_type(_v_a237) = 'VARCHAR') THEN (_v_a237->>'$') END AS a237,
         CASE WHEN json_type(_v_a238) <> 'NULL' AND (json_type(_v_a238) = 'VARCHAR') THEN (_v_a238->>'$') END AS a238,
         CASE WHEN json_type(_v_a239) <> 'NULL' AND (json_type(_v_a239) = 'VARCHAR') THEN (_v_a239->>'$') END AS a239,
         CASE WHEN json_type(_v_a240) <> 'NULL' AND (json_type(_v_a240) = 'VARCHAR') THEN (_v_a240->>'$') END AS a240,
         CASE WHEN json_type(_v_a241) <> 'NULL' AND (json_type(_v_a241) = 'VARCHAR') THEN (_v_a241->>'$') END AS a241,
         CASE WHEN json_type(_v_a242) <> 'NULL' AND (json_type(_v_a242) = 'VARCHAR') THEN (_v_a242->>'$') END AS a242,
         CASE WHEN json_type(_v_a243) <> 'NULL' AND (json_type(_v_a243) = 'VARCHAR') THEN (_v_a243->>'$') END AS a243,
         CASE WHEN json_type(_v_a244) <> 'NULL' AND (json_type(_v_a244) = 'VARCHAR') THEN (_v_a244->>'$') END AS a244,
         CASE WHEN json_type(_v_a245) <> 'NULL' AND (json_type(_v_a245) = 'VARCHAR') THEN (_v_a245->>'$') END AS a245,
         CASE WHEN json_type(_v_a246) <> 'NULL' AND (json_type(_v_a246) = 'VARCHAR') THEN (_v_a246->>'$') END AS a246,
         CASE WHEN json_type(_v_a247) <> 'NULL' AND (json_type(_v_a247) = 'VARCHAR') THEN (_v_a247->>'$') END AS a247,
         CASE WHEN json_type(_v_a248) <> 'NULL' AND (json_type(_v_a248) = 'VARCHAR') THEN (_v_a248->>'$') END AS a248,
         CASE WHEN json_type(_v_a249) <> 'NULL' AND (json_type(_v_a249) = 'VARCHAR') THEN (_v_a249->>'$') END AS a249,
         CASE WHEN json_type(_v_a250) <> 'NULL' AND (json_type(_v_a250) = 'VARCHAR') THEN (_v_a250->>'$') END AS a250,
         CASE WHEN json_type(_v_a251) <> 'NULL' AND (json_type(_v_a251) = 'VARCHAR') THEN (_v_a251->>'$') END AS a251,
         CASE WHEN json_type(_v_a252) <> 'NULL' AND (json_type(_v_a252) = 'VARCHAR') THEN (_v_a252->>'$') END AS a252,
         CASE WHEN json_type(_v_a253) <> 'NULL' AND (json_type(_v_a253) = 'VARCHAR') THEN (_v_a253->>'$') END AS a253,
         CASE WHEN json_type(_v_a254) <> 'NULL' AND (json_type(_v_a254) = 'VARCHAR') THEN (_v_a254->>'$') END AS a254,
         CASE WHEN json_type(_v_a255) <> 'NULL' AND (json_type(_v_a255) = 'VARCHAR') THEN (_v_a255->>'$') END AS a255,
         CASE WHEN json_type(_v_a256) <> 'NULL' AND (json_type(_v_a256) = 'VARCHAR') THEN (_v_a256->>'$') END AS a256,
         CASE WHEN json_type(_v_a257) <> 'NULL' AND (json_type(_v_a257) = 'VARCHAR') THEN (_v_a257->>'$') END AS a257,
         CASE WHEN json_type(_v_a258) <> 'NULL' AND (json_type(_v_a258) = 'VARCHAR') THEN (_v_a258->>'$') END AS a258,
         CASE WHEN json_type(_v_a259) <> 'NULL' AND (json_type(_v_a259) = 'VARCHAR') THEN (_v_a259->>'$') END AS a259,
         CASE WHEN json_type(_v_a260) <> 'NULL' AND (json_type(_v_a260) = 'VARCHAR') THEN (_v_a260->>'$') END AS a260,
         CASE WHEN json_type(_v_a261) <> 'NULL' AND (json_type(_v_a261) = 'VARCHAR') THEN (_v_a261->>'$') END AS a261,
         CASE WHEN json_type(_v_a262) <> 'NULL' AND (json_type(_v_a262) = 'VARCHAR') THEN (_v_a262->>'$') END AS a262,
         CASE WHEN json_type(_v_a263) <> 'NULL' AND (json_type(_v_a263) = 'VARCHAR') THEN (_v_a263->>'$') END AS a263,
         CASE WHEN json_type(_v_a264) <> 'NULL' AND (json_type(_v_a264) = 'VARCHAR') THEN (_v_a264->>'$') END AS a264,
         CASE WHEN json_type(_v_a265) <> 'NULL' AND (json_type(_v_a265) = 'VARCHAR') THEN (_v_a265->>'$') END AS a265,
         CASE WHEN json_type(_v_a266) <> 'NULL' AND (json_type(_v_a266) = 'VARCHAR') THEN (_v_a266->>'$') END AS a266,
         CASE WHEN json_type(_v_a267) <> 'NULL' AND (json_type(_v_a267) = 'VARCHAR') THEN (_v_a267->>'$') END AS a267,
         CASE WHEN json_type(_v_a268) <> 'NULL' AND (json_type(_v_a268) = 'VARCHAR') THEN (_v_a268->>'$') END AS a268,
         CASE WHEN json_type(_v_a269) <> 'NULL' AND (json_type(_v_a269) = 'VARCHAR') THEN (_v_a269->>'$') END AS a269,
         CASE WHEN json_type(_v_a270) <> 'NULL' AND (json_type(_v_a270) = 'VARCHAR') THEN (_v_a270->>'$') END AS a270,
         CASE WHEN json_type(_v_a271) <> 'NULL' AND (json_type(_v_a271) = 'VARCHAR') THEN (_v_a271->>'$') END AS a271,
         CASE WHEN json_type(_v_a272) <> 'NULL' AND (json_type(_v_a272) = 'VARCHAR') THEN (_v_a272->>'$') END AS a272,
         CASE WHEN json_type(_v_a273) <> 'NULL' AND (json_type(_v_a273) = 'VARCHAR') THEN (_v_a273->>'$') END AS a273,
         CASE WHEN json_type(_v_a274) <> 'NULL' AND (json_type(_v_a274) = 'VARCHAR') THEN (_v_a274->>'$') END AS a274,
         CASE WHEN json_type(_v_a275) <> 'NULL' AND (json_type(_v_a275) = 'VARCHAR') THEN (_v_a275->>'$') END AS a275,
         CASE WHEN json_type(_v_a276) <> 'NULL' AND (json_type(_v_a276) = 'VARCHAR') THEN (_v_a276->>'$') END AS a276,
         CASE WHEN json_type(_v_a277) <> 'NULL' AND (json_type(_v_a277) = 'VARCHAR') THEN (_v_a277->>'$') END AS a277,
         CASE WHEN json_type(_v_a278) <> 'NULL' AND (json_type(_v_a278) = 'VARCHAR') THEN (_v_a278->>'$') END AS a278,
         CASE WHEN json_type(_v_a279) <> 'NULL' AND (json_type(_v_a279) = 'VARCHAR') THEN (_v_a279->>'$') END AS a279,
         CASE WHEN json_type(_v_a280) <> 'NULL' AND (json_type(_v_a280) = 'VARCHAR') THEN (_v_a280->>'$') END AS a280,
         CASE WHEN json_type(_v_a281) <> 'NULL' AND (json_type(_v_a281) = 'VARCHAR') THEN (_v_a281->>'$') END AS a281,
         CASE WHEN json_type(_v_a282) <> 'NULL' AND (json_type(_v_a282) = 'VARCHAR') THEN (_v_a282->>'$') END AS a282,
         CASE WHEN json_type(_v_a283) <> 'NULL' AND (json_type(_v_a283) = 'VARCHAR') THEN (_v_a283->>'$') END AS a283,
         CASE WHEN json_type(_v_a284) <> 'NULL' AND (json_type(_v_a284) = 'VARCHAR') THEN (_v_a284->>'$') END AS a284,
         CASE WHEN json_type(_v_a285) <> 'NULL' AND (json_type(_v_a285) = 'VARCHAR') THEN (_v_a285->>'$') END AS a285,
         CASE WHEN json_type(_v_a286) <> 'NULL' AND (json_type(_v_a286) = 'VARCHAR') THEN (_v_a286->>'$') END AS a286,
         CASE WHEN json_type(_v_a287) <> 'NULL' AND (json_type(_v_a287) = 'VARCHAR') THEN (_v_a287->>'$') END AS a287,
         CASE WHEN json_type(_v_a288) <> 'NULL' AND (json_type(_v_a288) = 'VARCHAR') THEN (_v_a288->>'$') END AS a288,
         CASE WHEN json_type(_v_a289) <> 'NULL' AND (json_type(_v_a289) = 'VARCHAR') THEN (_v_a289->>'$') END AS a289,
         CASE WHEN json_type(_v_a290) <> 'NULL' AND (json_type(_v_a290) = 'VARCHAR') THEN (_v_a290->>'$') END AS a290,
         CASE WHEN json_type(_v_a291) <> 'NULL' AND (json_type(_v_a291) = 'VARCHAR') THEN (_v_a291->>'$') END AS a291,
         CASE WHEN json_type(_v_a292) <> 'NULL' AND (json_type(_v_a292) = 'VARCHAR') THEN (_v_a292->>'$') END AS a292,
         CASE WHEN json_type(_v_a293) <> 'NULL' AND (json_type(_v_a293) = 'VARCHAR') THEN (_v_a293->>'$') END AS a293,
         CASE WHEN json_type(_v_a294) <> 'NULL' AND (json_type(_v_a294) = 'VARCHAR') THEN (_v_a294->>'$') END AS a294,
         CASE WHEN json_type(_v_a295) <> 'NULL' AND (json_type(_v_a295) = 'VARCHAR') THEN (_v_a295->>'$') END AS a295,
         CASE WHEN json_type(_v_a296) <> 'NULL' AND (json_type(_v_a296) = 'VARCHAR') THEN (_v_a296->>'$') END AS a296,
         CASE WHEN json_type(_v_a297) <> 'NULL' AND (json_type(_v_a297) = 'VARCHAR') THEN (_v_a297->>'$') END AS a297,
         CASE WHEN json_type(_v_a298) <> 'NULL' AND (json_type(_v_a298) = 'VARCHAR') THEN (_v_a298->>'$') END AS a298,
         CASE WHEN json_type(_v_a299) <> 'NULL' AND (json_type(_v_a299) = 'VARCHAR') THEN (_v_a299->>'$') END AS a299,
         CASE WHEN json_type(_v_a300) <> 'NULL' AND (json_type(_v_a300) = 'VARCHAR') THEN (_v_a300->>'$') END AS a300,
         CASE WHEN json_type(_v_a301) <> 'NULL' AND (json_type(_v_a301) = 'VARCHAR') THEN (_v_a301->>'$') END AS a301,
         CASE WHEN json_type(_v_a302) <> 'NULL' AND (json_type(_v_a302) = 'VARCHAR') THEN (_v_a302->>'$') END AS a302,
         CASE WHEN json_type(_v_a303) <> 'NULL' AND (json_type(_v_a303) = 'VARCHAR') THEN (_v_a303->>'$') END AS a303,
         CASE WHEN json_type(_v_a304) <> 'NULL' AND (json_type(_v_a304) = 'VARCHAR') THEN (_v_a304->>'$') END AS a304,
         CASE WHEN json_type(_v_a305) <> 'NULL' AND (json_type(_v_a305) = 'VARCHAR') THEN (_v_a305->>'$') END AS a305,
         CASE WHEN json_type(_v_a306) <> 'NULL' AND (json_type(_v_a306) = 'VARCHAR') THEN (_v_a306->>'$') END AS a306,
         CASE WHEN json_type(_v_a307) <> 'NULL' AND (json_type(_v_a307) = 'VARCHAR') THEN (_v_a307->>'$') END AS a307,
         CASE WHEN json_type(_v_a308) <> 'NULL' AND (json_type(_v_a308) = 'VARCHAR') THEN (_v_a308->>'$') END AS a308,
         CASE WHEN json_type(_v_a309) <> 'NULL' AND (json_type(_v_a309) = 'VARCHAR') THEN (_v_a309->>'$') END AS a309,
         CASE WHEN json_type(_v_a310) <> 'NULL' AND (json_type(_v_a310) = 'VARCHAR') THEN (_v_a310->>'$') END AS a310
  FROM t_z2_v),
w1_ev AS (
  SELECT *, row_number() OVER (PARTITION BY matnr ORDER BY topic, "partition", "offset") AS n
  FROM t_z1 WHERE reason IS NULL),
w1_walk AS (
  SELECT matnr, CAST(0 AS BIGINT) AS n, FALSE AS present, NULL::VARCHAR AS a001, NULL::VARCHAR AS a002, NULL::VARCHAR AS a003, NULL::VARCHAR AS a004, NULL::VARCHAR AS a005, NULL::VARCHAR AS a006, NULL::VARCHAR AS a007, NULL::VARCHAR AS a008, NULL::VARCHAR AS a009, NULL::VARCHAR AS a010, NULL::VARCHAR AS a011, NULL::VARCHAR AS a012, NULL::VARCHAR AS a013, NULL::VARCHAR AS a014, NULL::VARCHAR AS a015, NULL::VARCHAR AS a016, NULL::VARCHAR AS a017, NULL::VARCHAR AS a018, NULL::VARCHAR AS a019, NULL::VARCHAR AS a020, NULL::VARCHAR AS a021, NULL::VARCHAR AS a022, NULL::VARCHAR AS a023, NULL::VARCHAR AS a024, NULL::VARCHAR AS a025, NULL::VARCHAR AS a026, NULL::VARCHAR AS a027, NULL::VARCHAR AS a028, NULL::VARCHAR AS a029, NULL::VARCHAR AS a030, NULL::VARCHAR AS a031, NULL::VARCHAR AS a032, NULL::VARCHAR AS a033, NULL::VARCHAR AS a034, NULL::VARCHAR AS a035, NULL::VARCHAR AS a036, NULL::VARCHAR AS a037, NULL::VARCHAR AS a038, NULL::VARCHAR AS a039, NULL::VARCHAR AS a040, NULL::VARCHAR AS a041, NULL::VARCHAR AS a042, NULL::VARCHAR AS a043, NULL::VARCHAR AS a044, NULL::VARCHAR AS a045, NULL::VARCHAR AS a046, NULL::VARCHAR AS a047, NULL::VARCHAR AS a048, NULL::VARCHAR AS a049, NULL::VARCHAR AS a050, NULL::VARCHAR AS a051, NULL::VARCHAR AS a052, NULL::VARCHAR AS a053, NULL::VARCHAR AS a054, NULL::VARCHAR AS a055, NULL::VARCHAR AS a056, NULL::VARCHAR AS a057, NULL::VARCHAR AS a058, NULL::VARCHAR AS a059, NULL::VARCHAR AS a060, NULL::VARCHAR AS a061, NULL::VARCHAR AS a062, NULL::VARCHAR AS a063, NULL::VARCHAR AS a064, NULL::VARCHAR AS a065, NULL::VARCHAR AS a066, NULL::VARCHAR AS a067, NULL::VARCHAR AS a068, NULL::VARCHAR AS a069, NULL::VARCHAR AS a070, NULL::VARCHAR AS a071, NULL::VARCHAR AS a072, NULL::VARCHAR AS a073, NULL::VARCHAR AS a074, NULL::VARCHAR AS a075, NULL::VARCHAR AS a076, NULL::VARCHAR AS a077, NULL::VARCHAR AS a078, NULL::VARCHAR AS a079, NULL::VARCHAR AS a080, NULL::VARCHAR AS a081, NULL::VARCHAR AS a082, NULL::VARCHAR AS a083, NULL::VARCHAR AS a084, NULL::VARCHAR AS a085, NULL::VARCHAR AS a086, NULL::VARCHAR AS a087, NULL::VARCHAR AS a088, NULL::VARCHAR AS a089, NULL::VARCHAR AS a090, NULL::VARCHAR AS a091, NULL::VARCHAR AS a092, NULL::VARCHAR AS a093, NULL::VARCHAR AS a094, NULL::VARCHAR AS a095, NULL::VARCHAR AS a096, NULL::VARCHAR AS a097, NULL::VARCHAR AS a098, NULL::VARCHAR AS a099, NULL::VARCHAR AS a100, NULL::VARCHAR AS a101, NULL::VARCHAR AS a102, NULL::VARCHAR AS a103, NULL::VARCHAR AS a104, NULL::VARCHAR AS a105, NULL::VARCHAR AS a106, NULL::VARCHAR AS a107, NULL::VARCHAR AS a108, NULL::VARCHAR AS a109, NULL::VARCHAR AS a110, NULL::VARCHAR AS a111, NULL::VARCHAR AS a112, NULL::VARCHAR AS a113, NULL::VARCHAR AS a114, NULL::VARCHAR AS a115, NULL::VARCHAR AS a116, NULL::VARCHAR AS a117, NULL::VARCHAR AS a118, NULL::VARCHAR AS a119, NULL::VARCHAR AS a120, NULL::VARCHAR AS a121, NULL::VARCHAR AS a122, NULL::VARCHAR AS a123, NULL::VARCHAR AS a124, NULL::VARCHAR AS a125, NULL::VARCHAR AS a126, NULL::VARCHAR AS a127, NULL::VARCHAR AS a128, NULL::VARCHAR AS a129, NULL::VARCHAR AS a130, NULL::VARCHAR AS a131, NULL::VARCHAR AS a132, NULL::VARCHAR AS a133, NULL::VARCHAR AS a134, NULL::VARCHAR AS a135, NULL::VARCHAR AS a136, NULL::VARCHAR AS a137, NULL::VARCHAR AS a138, NULL::VARCHAR AS a139, NULL::VARCHAR AS a140, NULL::VARCHAR AS a141, NULL::VARCHAR AS a142, NULL::VARCHAR AS a143, NULL::VARCHAR AS a144, NULL::VARCHAR AS a145, NULL::VARCHAR AS a146, NULL::VARCHAR AS a147, NULL::VARCHAR AS a148, NULL::VARCHAR AS a149, NULL::VARCHAR AS a150, NULL::TIMESTAMP AS "timestamp"
  FROM (SELECT DISTINCT matnr FROM w1_ev)
  UNION ALL
  SELECT w.matnr, e.n,
         CASE e.operation WHEN 'insert' THEN TRUE WHEN 'upsert' THEN TRUE WHEN 'update' THEN w.present ELSE FALSE END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a001 ELSE w.a001 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a002 ELSE w.a002 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a003 ELSE w.a003 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a004 ELSE w.a004 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a005 ELSE w.a005 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a006 ELSE w.a006 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a007 ELSE w.a007 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a008 ELSE w.a008 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a009 ELSE w.a009 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a010 ELSE w.a010 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a011 ELSE w.a011 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a012 ELSE w.a012 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a013 ELSE w.a013 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a014 ELSE w.a014 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a015 ELSE w.a015 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a016 ELSE w.a016 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a017 ELSE w.a017 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a018 ELSE w.a018 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a019 ELSE w.a019 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a020 ELSE w.a020 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a021 ELSE w.a021 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a022 ELSE w.a022 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a023 ELSE w.a023 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a024 ELSE w.a024 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a025 ELSE w.a025 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a026 ELSE w.a026 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a027 ELSE w.a027 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a028 ELSE w.a028 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a029 ELSE w.a029 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a030 ELSE w.a030 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a031 ELSE w.a031 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a032 ELSE w.a032 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a033 ELSE w.a033 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a034 ELSE w.a034 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a035 ELSE w.a035 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a036 ELSE w.a036 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a037 ELSE w.a037 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a038 ELSE w.a038 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a039 ELSE w.a039 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a040 ELSE w.a040 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a041 ELSE w.a041 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a042 ELSE w.a042 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a043 ELSE w.a043 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a044 ELSE w.a044 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a045 ELSE w.a045 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a046 ELSE w.a046 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a047 ELSE w.a047 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a048 ELSE w.a048 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a049 ELSE w.a049 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a050 ELSE w.a050 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a051 ELSE w.a051 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a052 ELSE w.a052 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a053 ELSE w.a053 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a054 ELSE w.a054 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a055 ELSE w.a055 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a056 ELSE w.a056 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a057 ELSE w.a057 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a058 ELSE w.a058 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a059 ELSE w.a059 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a060 ELSE w.a060 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a061 ELSE w.a061 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a062 ELSE w.a062 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a063 ELSE w.a063 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a064 ELSE w.a064 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a065 ELSE w.a065 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a066 ELSE w.a066 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a067 ELSE w.a067 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a068 ELSE w.a068 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a069 ELSE w.a069 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a070 ELSE w.a070 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a071 ELSE w.a071 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a072 ELSE w.a072 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a073 ELSE w.a073 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a074 ELSE w.a074 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a075 ELSE w.a075 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a076 ELSE w.a076 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a077 ELSE w.a077 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a078 ELSE w.a078 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a079 ELSE w.a079 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a080 ELSE w.a080 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a081 ELSE w.a081 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a082 ELSE w.a082 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a083 ELSE w.a083 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a084 ELSE w.a084 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a085 ELSE w.a085 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a086 ELSE w.a086 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a087 ELSE w.a087 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a088 ELSE w.a088 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a089 ELSE w.a089 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a090 ELSE w.a090 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a091 ELSE w.a091 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a092 ELSE w.a092 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a093 ELSE w.a093 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a094 ELSE w.a094 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a095 ELSE w.a095 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a096 ELSE w.a096 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a097 ELSE w.a097 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a098 ELSE w.a098 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a099 ELSE w.a099 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a100 ELSE w.a100 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a101 ELSE w.a101 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a102 ELSE w.a102 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a103 ELSE w.a103 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a104 ELSE w.a104 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a105 ELSE w.a105 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a106 ELSE w.a106 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a107 ELSE w.a107 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a108 ELSE w.a108 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a109 ELSE w.a109 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a110 ELSE w.a110 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a111 ELSE w.a111 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a112 ELSE w.a112 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a113 ELSE w.a113 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a114 ELSE w.a114 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a115 ELSE w.a115 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a116 ELSE w.a116 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a117 ELSE w.a117 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a118 ELSE w.a118 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a119 ELSE w.a119 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a120 ELSE w.a120 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a121 ELSE w.a121 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a122 ELSE w.a122 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a123 ELSE w.a123 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a124 ELSE w.a124 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a125 ELSE w.a125 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a126 ELSE w.a126 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a127 ELSE w.a127 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a128 ELSE w.a128 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a129 ELSE w.a129 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a130 ELSE w.a130 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a131 ELSE w.a131 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a132 ELSE w.a132 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a133 ELSE w.a133 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a134 ELSE w.a134 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a135 ELSE w.a135 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a136 ELSE w.a136 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a137 ELSE w.a137 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a138 ELSE w.a138 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a139 ELSE w.a139 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a140 ELSE w.a140 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a141 ELSE w.a141 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a142 ELSE w.a142 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a143 ELSE w.a143 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a144 ELSE w.a144 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a145 ELSE w.a145 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a146 ELSE w.a146 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a147 ELSE w.a147 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a148 ELSE w.a148 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a149 ELSE w.a149 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a150 ELSE w.a150 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.timestamp ELSE w.timestamp END
  FROM w1_walk w JOIN w1_ev e ON w.matnr = e.matnr AND e.n = w.n + 1),
w1_final AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY matnr ORDER BY n DESC) AS rn FROM w1_walk)
  WHERE rn = 1 AND present),
w2_ev AS (
  SELECT *, row_number() OVER (PARTITION BY matnr ORDER BY topic, "partition", "offset") AS n
  FROM t_z2 WHERE reason IS NULL),
w2_walk AS (
  SELECT matnr, CAST(0 AS BIGINT) AS n, FALSE AS present, NULL::VARCHAR AS a151, NULL::VARCHAR AS a152, NULL::VARCHAR AS a153, NULL::VARCHAR AS a154, NULL::VARCHAR AS a155, NULL::VARCHAR AS a156, NULL::VARCHAR AS a157, NULL::VARCHAR AS a158, NULL::VARCHAR AS a159, NULL::VARCHAR AS a160, NULL::VARCHAR AS a161, NULL::VARCHAR AS a162, NULL::VARCHAR AS a163, NULL::VARCHAR AS a164, NULL::VARCHAR AS a165, NULL::VARCHAR AS a166, NULL::VARCHAR AS a167, NULL::VARCHAR AS a168, NULL::VARCHAR AS a169, NULL::VARCHAR AS a170, NULL::VARCHAR AS a171, NULL::VARCHAR AS a172, NULL::VARCHAR AS a173, NULL::VARCHAR AS a174, NULL::VARCHAR AS a175, NULL::VARCHAR AS a176, NULL::VARCHAR AS a177, NULL::VARCHAR AS a178, NULL::VARCHAR AS a179, NULL::VARCHAR AS a180, NULL::VARCHAR AS a181, NULL::VARCHAR AS a182, NULL::VARCHAR AS a183, NULL::VARCHAR AS a184, NULL::VARCHAR AS a185, NULL::VARCHAR AS a186, NULL::VARCHAR AS a187, NULL::VARCHAR AS a188, NULL::VARCHAR AS a189, NULL::VARCHAR AS a190, NULL::VARCHAR AS a191, NULL::VARCHAR AS a192, NULL::VARCHAR AS a193, NULL::VARCHAR AS a194, NULL::VARCHAR AS a195, NULL::VARCHAR AS a196, NULL::VARCHAR AS a197, NULL::VARCHAR AS a198, NULL::VARCHAR AS a199, NULL::VARCHAR AS a200, NULL::VARCHAR AS a201, NULL::VARCHAR AS a202, NULL::VARCHAR AS a203, NULL::VARCHAR AS a204, NULL::VARCHAR AS a205, NULL::VARCHAR AS a206, NULL::VARCHAR AS a207, NULL::VARCHAR AS a208, NULL::VARCHAR AS a209, NULL::VARCHAR AS a210, NULL::VARCHAR AS a211, NULL::VARCHAR AS a212, NULL::VARCHAR AS a213, NULL::VARCHAR AS a214, NULL::VARCHAR AS a215, NULL::VARCHAR AS a216, NULL::VARCHAR AS a217, NULL::VARCHAR AS a218, NULL::VARCHAR AS a219, NULL::VARCHAR AS a220, NULL::VARCHAR AS a221, NULL::VARCHAR AS a222, NULL::VARCHAR AS a223, NULL::VARCHAR AS a224, NULL::VARCHAR AS a225, NULL::VARCHAR AS a226, NULL::VARCHAR AS a227, NULL::VARCHAR AS a228, NULL::VARCHAR AS a229, NULL::VARCHAR AS a230, NULL::VARCHAR AS a231, NULL::VARCHAR AS a232, NULL::VARCHAR AS a233, NULL::VARCHAR AS a234, NULL::VARCHAR AS a235, NULL::VARCHAR AS a236, NULL::VARCHAR AS a237, NULL::VARCHAR AS a238, NULL::VARCHAR AS a239, NULL::VARCHAR AS a240, NULL::VARCHAR AS a241, NULL::VARCHAR AS a242, NULL::VARCHAR AS a243, NULL::VARCHAR AS a244, NULL::VARCHAR AS a245, NULL::VARCHAR AS a246, NULL::VARCHAR AS a247, NULL::VARCHAR AS a248, NULL::VARCHAR AS a249, NULL::VARCHAR AS a250, NULL::VARCHAR AS a251, NULL::VARCHAR AS a252, NULL::VARCHAR AS a253, NULL::VARCHAR AS a254, NULL::VARCHAR AS a255, NULL::VARCHAR AS a256, NULL::VARCHAR AS a257, NULL::VARCHAR AS a258, NULL::VARCHAR AS a259, NULL::VARCHAR AS a260, NULL::VARCHAR AS a261, NULL::VARCHAR AS a262, NULL::VARCHAR AS a263, NULL::VARCHAR AS a264, NULL::VARCHAR AS a265, NULL::VARCHAR AS a266, NULL::VARCHAR AS a267, NULL::VARCHAR AS a268, NULL::VARCHAR AS a269, NULL::VARCHAR AS a270, NULL::VARCHAR AS a271, NULL::VARCHAR AS a272, NULL::VARCHAR AS a273, NULL::VARCHAR AS a274, NULL::VARCHAR AS a275, NULL::VARCHAR AS a276, NULL::VARCHAR AS a277, NULL::VARCHAR AS a278, NULL::VARCHAR AS a279, NULL::VARCHAR AS a280, NULL::VARCHAR AS a281, NULL::VARCHAR AS a282, NULL::VARCHAR AS a283, NULL::VARCHAR AS a284, NULL::VARCHAR AS a285, NULL::VARCHAR AS a286, NULL::VARCHAR AS a287, NULL::VARCHAR AS a288, NULL::VARCHAR AS a289, NULL::VARCHAR AS a290, NULL::VARCHAR AS a291, NULL::VARCHAR AS a292, NULL::VARCHAR AS a293, NULL::VARCHAR AS a294, NULL::VARCHAR AS a295, NULL::VARCHAR AS a296, NULL::VARCHAR AS a297, NULL::VARCHAR AS a298, NULL::VARCHAR AS a299, NULL::VARCHAR AS a300, NULL::VARCHAR AS a301, NULL::VARCHAR AS a302, NULL::VARCHAR AS a303, NULL::VARCHAR AS a304, NULL::VARCHAR AS a305, NULL::VARCHAR AS a306, NULL::VARCHAR AS a307, NULL::VARCHAR AS a308, NULL::VARCHAR AS a309, NULL::VARCHAR AS a310, NULL::TIMESTAMP AS "timestamp"
  FROM (SELECT DISTINCT matnr FROM w2_ev)
  UNION ALL
  SELECT w.matnr, e.n,
         CASE e.operation WHEN 'insert' THEN TRUE WHEN 'upsert' THEN TRUE WHEN 'update' THEN w.present ELSE FALSE END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a151 ELSE w.a151 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a152 ELSE w.a152 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a153 ELSE w.a153 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a154 ELSE w.a154 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a155 ELSE w.a155 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a156 ELSE w.a156 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a157 ELSE w.a157 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a158 ELSE w.a158 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a159 ELSE w.a159 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a160 ELSE w.a160 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a161 ELSE w.a161 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a162 ELSE w.a162 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a163 ELSE w.a163 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a164 ELSE w.a164 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a165 ELSE w.a165 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a166 ELSE w.a166 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a167 ELSE w.a167 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a168 ELSE w.a168 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a169 ELSE w.a169 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a170 ELSE w.a170 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a171 ELSE w.a171 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a172 ELSE w.a172 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a173 ELSE w.a173 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a174 ELSE w.a174 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a175 ELSE w.a175 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a176 ELSE w.a176 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a177 ELSE w.a177 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a178 ELSE w.a178 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a179 ELSE w.a179 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a180 ELSE w.a180 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a181 ELSE w.a181 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a182 ELSE w.a182 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a183 ELSE w.a183 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a184 ELSE w.a184 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a185 ELSE w.a185 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a186 ELSE w.a186 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a187 ELSE w.a187 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a188 ELSE w.a188 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a189 ELSE w.a189 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a190 ELSE w.a190 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a191 ELSE w.a191 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a192 ELSE w.a192 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a193 ELSE w.a193 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a194 ELSE w.a194 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a195 ELSE w.a195 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a196 ELSE w.a196 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a197 ELSE w.a197 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a198 ELSE w.a198 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a199 ELSE w.a199 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a200 ELSE w.a200 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a201 ELSE w.a201 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a202 ELSE w.a202 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a203 ELSE w.a203 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a204 ELSE w.a204 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a205 ELSE w.a205 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a206 ELSE w.a206 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a207 ELSE w.a207 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a208 ELSE w.a208 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a209 ELSE w.a209 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a210 ELSE w.a210 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a211 ELSE w.a211 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a212 ELSE w.a212 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a213 ELSE w.a213 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a214 ELSE w.a214 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a215 ELSE w.a215 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a216 ELSE w.a216 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a217 ELSE w.a217 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a218 ELSE w.a218 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a219 ELSE w.a219 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a220 ELSE w.a220 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a221 ELSE w.a221 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a222 ELSE w.a222 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a223 ELSE w.a223 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a224 ELSE w.a224 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a225 ELSE w.a225 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a226 ELSE w.a226 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a227 ELSE w.a227 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a228 ELSE w.a228 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a229 ELSE w.a229 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a230 ELSE w.a230 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a231 ELSE w.a231 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a232 ELSE w.a232 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a233 ELSE w.a233 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a234 ELSE w.a234 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a235 ELSE w.a235 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a236 ELSE w.a236 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a237 ELSE w.a237 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a238 ELSE w.a238 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a239 ELSE w.a239 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a240 ELSE w.a240 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a241 ELSE w.a241 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a242 ELSE w.a242 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a243 ELSE w.a243 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a244 ELSE w.a244 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a245 ELSE w.a245 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a246 ELSE w.a246 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a247 ELSE w.a247 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a248 ELSE w.a248 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a249 ELSE w.a249 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a250 ELSE w.a250 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a251 ELSE w.a251 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a252 ELSE w.a252 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a253 ELSE w.a253 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a254 ELSE w.a254 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a255 ELSE w.a255 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a256 ELSE w.a256 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a257 ELSE w.a257 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a258 ELSE w.a258 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a259 ELSE w.a259 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a260 ELSE w.a260 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a261 ELSE w.a261 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a262 ELSE w.a262 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a263 ELSE w.a263 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a264 ELSE w.a264 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a265 ELSE w.a265 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a266 ELSE w.a266 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a267 ELSE w.a267 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a268 ELSE w.a268 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a269 ELSE w.a269 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a270 ELSE w.a270 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a271 ELSE w.a271 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a272 ELSE w.a272 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a273 ELSE w.a273 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a274 ELSE w.a274 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a275 ELSE w.a275 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a276 ELSE w.a276 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a277 ELSE w.a277 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a278 ELSE w.a278 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a279 ELSE w.a279 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a280 ELSE w.a280 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a281 ELSE w.a281 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a282 ELSE w.a282 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a283 ELSE w.a283 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a284 ELSE w.a284 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a285 ELSE w.a285 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a286 ELSE w.a286 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a287 ELSE w.a287 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a288 ELSE w.a288 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a289 ELSE w.a289 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a290 ELSE w.a290 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a291 ELSE w.a291 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a292 ELSE w.a292 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a293 ELSE w.a293 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a294 ELSE w.a294 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a295 ELSE w.a295 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a296 ELSE w.a296 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a297 ELSE w.a297 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a298 ELSE w.a298 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a299 ELSE w.a299 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a300 ELSE w.a300 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a301 ELSE w.a301 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a302 ELSE w.a302 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a303 ELSE w.a303 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a304 ELSE w.a304 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a305 ELSE w.a305 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a306 ELSE w.a306 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a307 ELSE w.a307 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a308 ELSE w.a308 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a309 ELSE w.a309 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.a310 ELSE w.a310 END,
         CASE WHEN e.operation = 'upsert' OR (e.operation = 'insert' AND NOT w.present) OR (e.operation = 'update' AND w.present) THEN e.timestamp ELSE w.timestamp END
  FROM w2_walk w JOIN w2_ev e ON w.matnr = e.matnr AND e.n = w.n + 1),
w2_final AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY matnr ORDER BY n DESC) AS rn FROM w2_walk)
  WHERE rn = 1 AND present)
SELECT 1 AS half, matnr, [a001, a002, a003, a004, a005, a006, a007, a008, a009, a010, a011, a012, a013, a014, a015, a016, a017, a018, a019, a020, a021, a022, a023, a024, a025, a026, a027, a028, a029, a030, a031, a032, a033, a034, a035, a036, a037, a038, a039, a040, a041, a042, a043, a044, a045, a046, a047, a048, a049, a050, a051, a052, a053, a054, a055, a056, a057, a058, a059, a060, a061, a062, a063, a064, a065, a066, a067, a068, a069, a070, a071, a072, a073, a074, a075, a076, a077, a078, a079, a080, a081, a082, a083, a084, a085, a086, a087, a088, a089, a090, a091, a092, a093, a094, a095, a096, a097, a098, a099, a100, a101, a102, a103, a104, a105, a106, a107, a108, a109, a110, a111, a112, a113, a114, a115, a116, a117, a118, a119, a120, a121, a122, a123, a124, a125, a126, a127, a128, a129, a130, a131, a132, a133, a134, a135, a136, a137, a138, a139, a140, a141, a142, a143, a144, a145, a146, a147, a148, a149, a150] AS attrs FROM w1_final
UNION ALL SELECT 2, matnr, [a151, a152, a153, a154, a155, a156, a157, a158, a159, a160, a161, a162, a163, a164, a165, a166, a167, a168, a169, a170, a171, a172, a173, a174, a175, a176, a177, a178, a179, a180, a181, a182, a183, a184, a185, a186, a187, a188, a189, a190, a191, a192, a193, a194, a195, a196, a197, a198, a199, a200, a201, a202, a203, a204, a205, a206, a207, a208, a209, a210, a211, a212, a213, a214, a215, a216, a217, a218, a219, a220, a221, a222, a223, a224, a225, a226, a227, a228, a229, a230, a231, a232, a233, a234, a235, a236, a237, a238, a239, a240, a241, a242, a243, a244, a245, a246, a247, a248, a249, a250, a251, a252, a253, a254, a255, a256, a257, a258, a259, a260, a261, a262, a263, a264, a265, a266, a267, a268, a269, a270, a271, a272, a273, a274, a275, a276, a277, a278, a279, a280, a281, a282, a283, a284, a285, a286, a287, a288, a289, a290, a291, a292, a293, a294, a295, a296, a297, a298, a299, a300, a301, a302, a303, a304, a305, a306, a307, a308, a309, a310] FROM w2_final
