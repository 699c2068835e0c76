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
by_day AS (SELECT matnr, werks, arrival, SUM(outstanding) AS amount FROM pending GROUP BY matnr, werks, arrival),
credit AS (
  SELECT matnr,
         CASE WHEN zzlogistical_mat IS NULL OR zzlogistical_mat IN ('', 'S') THEN matnr ELSE zzsalesmaterial END AS credited_matnr,
         CASE WHEN zzlogistical_mat IS NULL OR zzlogistical_mat IN ('', 'S') THEN 'self' ELSE 'parent' END AS route
  FROM article_master
  WHERE zzlogistical_mat IS NULL OR zzlogistical_mat IN ('', 'S')
     OR (mtart = 'ZVLG' AND attyp = '12' AND zzsalesmaterial IS NOT NULL)),
box_art AS (
  SELECT matnr, (zzlogistical_mat IS NULL OR zzlogistical_mat IN ('', 'S')) AS box_is_sale, unnest(components) AS c
  FROM article_master WHERE (mtart = 'ZTEX' AND attyp = '11') OR (mtart = 'ZBOX' AND attyp = '12')),
by_off AS (SELECT matnr, werks, arrival - DATE '2026-03-16' AS day_offset, amount FROM by_day),
credited AS (
  SELECT c.credited_matnr AS matnr, b.werks, b.day_offset, b.amount FROM by_off b JOIN credit c ON c.matnr = b.matnr
  UNION ALL
  SELECT CASE WHEN x.box_is_sale THEN x.matnr ELSE x.c.idnrk END, b.werks, b.day_offset, b.amount * COALESCE(x.c.menge, 0.0)
  FROM by_off b JOIN box_art x ON x.matnr = b.matnr),
series AS (SELECT matnr, werks, day_offset, SUM(amount) AS amount FROM credited GROUP BY matnr, werks, day_offset),
sf_row AS (
  SELECT * FROM (
    SELECT matnr, werks, nsp, ts_nsp, nst, ts_nst,
           row_number() OVER (PARTITION BY matnr, werks ORDER BY ts_update_dlk DESC NULLS LAST, nsp DESC NULLS LAST,
             nst DESC NULLS LAST, ts_nsp DESC NULLS LAST, ts_nst DESC NULLS LAST) AS rn
    FROM assortment) WHERE rn = 1),
sf AS (
  SELECT matnr, werks,
         CASE WHEN ts_nsp < (TIMESTAMP '2026-03-16 00:00:00' AT TIME ZONE 'Europe/Paris') AND nsp BETWEEN 20 AND 80 THEN nsp ELSE 100.0 END AS nsp_used,
         CASE WHEN ts_nst < (TIMESTAMP '2026-03-16 00:00:00' AT TIME ZONE 'Europe/Paris') AND nst BETWEEN 10 AND 90 THEN nst ELSE 100.0 END AS nst_used,
         (CASE WHEN ts_nsp < (TIMESTAMP '2026-03-16 00:00:00' AT TIME ZONE 'Europe/Paris') AND nsp BETWEEN 20 AND 80 THEN nsp ELSE 100.0 END / 100.0)
         * (CASE WHEN ts_nst < (TIMESTAMP '2026-03-16 00:00:00' AT TIME ZONE 'Europe/Paris') AND nst BETWEEN 10 AND 90 THEN nst ELSE 100.0 END / 100.0) AS ns
  FROM sf_row),
arr_pairs AS (SELECT DISTINCT matnr, werks FROM series),
arrivals AS (
  SELECT p.matnr, p.werks, k.k AS day_offset,
         CASE WHEN COALESCE(m.sector = '02', FALSE) THEN COALESCE(cur.amount, 0.0) ELSE COALESCE(prev.amount, 0.0) END
           * COALESCE(f.ns, 1.0) AS arrival_amount
  FROM arr_pairs p CROSS JOIN range(0, 16) k(k)
  LEFT JOIN article_master m ON m.matnr = p.matnr
  LEFT JOIN sf f ON f.matnr = p.matnr AND f.werks = p.werks
  LEFT JOIN series cur ON cur.matnr = p.matnr AND cur.werks = p.werks AND cur.day_offset = k.k
  LEFT JOIN series prev ON prev.matnr = p.matnr AND prev.werks = p.werks AND prev.day_offset = k.k - 1)
SELECT matnr, werks, CAST(day_offset AS INTEGER) AS day_offset, arrival_amount FROM arrivals
