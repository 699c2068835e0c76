SELECT e.topic, e."partition", e."offset", f.first_offset
FROM order_events e JOIN (SELECT topic, "partition", value, min("offset") AS first_offset FROM order_events GROUP BY ALL) f
  ON f.topic = e.topic AND f."partition" = e."partition" AND f.value = e.value
WHERE e."offset" > f.first_offset
