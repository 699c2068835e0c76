SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") + 1 AS next_offset
FROM change_messages GROUP BY ALL
