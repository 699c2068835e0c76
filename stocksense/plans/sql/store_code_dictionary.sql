SELECT zsiteatica, max(werks) AS werks FROM stores
WHERE zsiteatica IS NOT NULL AND vtweg IS NOT NULL AND vtweg <> '40' GROUP BY zsiteatica
