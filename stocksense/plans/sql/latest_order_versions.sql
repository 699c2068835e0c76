WITH ok0 AS (
  SELECT topic, "partition", "offset", value::JSON AS j FROM order_events
  WHERE CASE WHEN json_valid(value) THEN json_type(value::JSON) = 'OBJECT' ELSE FALSE END),
ok AS (SELECT topic, "partition", "offset", j->>'$.omsOrderId' AS order_id, j->>'$.siteId' AS site_id, j->>'$.state' AS state FROM ok0),
latest AS (
  SELECT order_id, site_id, state, "offset", versions FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS versions,
           row_number() OVER (PARTITION BY order_id ORDER BY "offset" DESC, "partition" DESC) AS rn
    FROM ok WHERE order_id IS NOT NULL) WHERE rn = 1)
SELECT * FROM latest
