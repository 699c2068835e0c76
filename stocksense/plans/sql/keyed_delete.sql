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
   AND g.g->>'$.shippingGroupId' = i.x->>'$.shippingGroupId'),
art_dict AS (SELECT code_legacy, max(matnr) AS matnr FROM article_master WHERE code_legacy IS NOT NULL GROUP BY code_legacy),
store_dict AS (SELECT zsiteatica, max(werks) AS werks FROM stores
               WHERE zsiteatica IS NOT NULL AND vtweg IS NOT NULL AND vtweg <> '40' GROUP BY zsiteatica),
coded AS (
  SELECT f.*, CASE WHEN site_id IN ('bodegaSite', 'basicSite') THEN sms_id || '0000' ELSE sms_size_color END AS article_code
  FROM flat f),
checked AS (
  SELECT c.*, a.matnr, s.werks,
         CASE WHEN c.location_id IS NULL THEN 'null_store'
              WHEN c.article_code IS NULL THEN 'null_article'
              WHEN c.picking_text IS NULL THEN 'null_picking_date'
              WHEN c.order_type IS NULL OR c.order_type = 'Marketplace' THEN 'order_type'
              WHEN a.matnr IS NULL THEN 'unknown_article'
              WHEN s.werks IS NULL THEN 'unknown_store' END AS reason
  FROM coded c LEFT JOIN art_dict a ON a.code_legacy = c.article_code LEFT JOIN store_dict s ON s.zsiteatica = c.location_id),
actions(site_id, order_status, action, sherpa_order_status) AS (VALUES
  ('bodegaSite', 'CREADO', 'ALTA', 'PICK_PENDING'), ('bodegaSite', 'EN PREPARACION', 'ALTA', 'PICK_PENDING'),
  ('bodegaSite', 'ENTREGADO', 'BAJA', NULL), ('bodegaSite', 'CANCELADO', 'BAJA', NULL),
  ('basicSite', 'CREADO', 'ALTA', 'PICK_PENDING'), ('basicSite', 'EN PREPARACION', 'ALTA', 'PICK_PENDING'),
  ('basicSite', 'ENTREGADO', 'BAJA', NULL), ('basicSite', 'CANCELADO', 'BAJA', NULL),
  ('bazarSite', 'SUBMITTED', 'ALTA', 'PICK_PENDING'), ('bazarSite', 'SPLIT', 'ALTA', 'PICK_PENDING'),
  ('bazarSite', 'SHIPPED', 'BAJA', NULL), ('bazarSite', 'DELIVERED', 'BAJA', NULL), ('bazarSite', 'CANCELLED', 'BAJA', NULL)),
acted AS (
  SELECT c.*, a.action, a.sherpa_order_status FROM checked c
  JOIN actions a ON a.site_id = c.site_id AND a.order_status = translate(upper(c.state), 'ÁÉÍÓÚÜÑ', 'AEIOUUN')
  WHERE c.reason IS NULL),
dels AS (SELECT matnr, werks, order_id, site_id FROM acted WHERE action = 'BAJA')
SELECT matnr, werks, order_id, site_id, order_date, order_preparation_date, order_delivery_date, unit_measure, amount, sherpa_order_status FROM customer_reservations t WHERE NOT EXISTS (SELECT 1 FROM dels c WHERE t.matnr IS NOT DISTINCT FROM c.matnr AND t.werks IS NOT DISTINCT FROM c.werks AND t.order_id IS NOT DISTINCT FROM c.order_id AND t.site_id IS NOT DISTINCT FROM c.site_id)
