WITH credit AS (
  SELECT matnr,
         CASE WHEN zzlogistical_mat IS NULL OR zzlogistical_mat IN ('', 'S') THEN matnr ELSE zzsalesmaterial END AS credited_matnr,
         CASE WHEN zzlogistical_mat IS NULL OR zzlogistical_mat IN ('', 'S') THEN 'self' ELSE 'parent' END AS route
  FROM article_master
  WHERE zzlogistical_mat IS NULL OR zzlogistical_mat IN ('', 'S')
     OR (mtart = 'ZVLG' AND attyp = '12' AND zzsalesmaterial IS NOT NULL))
SELECT * FROM credit
