WITH ok AS (
  SELECT topic, "partition", "offset", value::JSON AS j FROM order_events
  WHERE CASE WHEN json_valid(value) THEN json_type(value::JSON) = 'OBJECT' ELSE FALSE END),
hdr AS (
  SELECT topic, "partition", "offset", j,
         j->>'$.omsOrderId' AS order_id, j->>'$.siteId' AS site_id, j->>'$.orderType' AS order_type,
         j->>'$.state' AS state, j->>'$.creationDate' AS creation_text,
         CASE WHEN json_type(j, '$.commerceItems') = 'ARRAY' THEN json_array_length(j, '$.commerceItems') ELSE 0 END AS ni,
         CASE WHEN json_type(j, '$.shippingGroups') = 'ARRAY' THEN json_array_length(j, '$.shippingGroups') ELSE 0 END AS ng
  FROM ok),
it AS (
  SELECT h.*, unnest(range(CAST(ni AS BIGINT))) AS item_pos FROM hdr h WHERE ni > 0),
it2 AS (
  SELECT it.*, json_extract(j, '$.commerceItems[' || item_pos || ']') AS x FROM it),
gr AS (
  SELECT topic, "partition", "offset", unnest(range(CAST(ng AS BIGINT))) AS g_pos FROM hdr WHERE ng > 0),
gr2 AS (
  SELECT gr.topic, gr."partition", gr."offset", json_extract(h.j, '$.shippingGroups[' || g_pos || ']') AS g
  FROM gr JOIN hdr h ON h.topic = gr.topic AND h."partition" = gr."partition" AND h."offset" = gr."offset"),
flat AS (
  SELECT i.topic, i."partition", i."offset", CAST(i.item_pos AS INTEGER) AS item_pos, i.order_id, i.site_id, i.order_type, i.state,
         i.x->>'$.smsSizeColor' AS sms_size_color, i.x->>'$.smsId' AS sms_id, i.x->>'$.locationId' AS location_id,
         CAST(i.x->>'$.variableWeight' AS BOOLEAN) AS variable_weight, CAST(i.x->>'$.quantity' AS INTEGER) AS quantity,
         CAST(i.x->>'$.grossWeight' AS DOUBLE) AS gross_weight, i.x->>'$.shippingGroupId' AS shipping_group_id,
         g.g->>'$.pickingDate' AS picking_text, g.g->>'$.deliveryInformation.deliveryDate' AS delivery_text,
         i.creation_text
  FROM it2 i JOIN gr2 g ON g.topic = i.topic AND g."partition" = i."partition" AND g."offset" = i."offset"
   AND g.g->>'$.shippingGroupId' = i.x->>'$.shippingGroupId')
SELECT topic, "partition", "offset", item_pos, order_id, site_id, order_type, state, sms_size_color, sms_id, location_id, variable_weight, quantity, gross_weight, shipping_group_id, picking_text, delivery_text FROM flat
