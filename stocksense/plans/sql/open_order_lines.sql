WITH open_lines AS (
  SELECT * FROM purchase_orders
  WHERE bsart IN ('ZACT', 'ZADT', 'ZGPT', 'ZCCP', 'ZAXP', 'ZAC1', 'ZADE', 'ZAS1', 'ZATP')
    AND (loekz IS NULL OR loekz NOT IN ('X', 'L')) AND (retpo IS NULL OR retpo <> 'X') AND (elikz IS NULL OR elikz <> 'X'))
SELECT ebeln, ebelp, matnr, werks, bsart FROM open_lines
