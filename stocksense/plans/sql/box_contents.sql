WITH b AS (SELECT matnr, stlnr, unnest(components) AS c FROM article_master
           WHERE (mtart = 'ZTEX' AND attyp = '11') OR (mtart = 'ZBOX' AND attyp = '12'))
SELECT matnr, stlnr, c.idnrk AS component, COALESCE(c.menge, 0.0) AS units FROM b
