WITH open_lines AS (
  SELECT * FROM purchase_orders
  WHERE bsart IN ('ZACT', 'ZADT', 'ZGPT', 'ZCCP', 'ZAXP', 'ZAC1', 'ZADE', 'ZAS1', 'ZATP')
    AND (loekz IS NULL OR loekz NOT IN ('X', 'L')) AND (retpo IS NULL OR retpo <> 'X') AND (elikz IS NULL OR elikz <> 'X')),
sched AS (SELECT ebeln, ebelp, matnr, werks, unnest(schedule) AS s FROM open_lines),
pending AS (
  SELECT ebeln, ebelp, s.etenr AS etenr, matnr, werks,
         COALESCE(try_strptime(s.eindt, '%Y%m%d')::DATE, DATE '1970-01-01') AS arrival,
         greatest(0.0, s.menge - s.wemng) AS outstanding
  FROM sched WHERE s.eindt >= '20260315' AND s.eindt < '20260401' AND s.wemng <> s.menge),
by_day AS (SELECT matnr, werks, arrival, SUM(outstanding) AS amount FROM pending GROUP BY matnr, werks, arrival)
SELECT * FROM by_day
