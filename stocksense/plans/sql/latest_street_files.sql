WITH names AS (SELECT file_name, count(*) AS lines FROM street_lines GROUP BY file_name),
cands AS (
  SELECT file_name, lines,
         CASE WHEN regexp_full_match(file_name, 'TRAM-NAL[.]F[0-9]{6}') THEN 'stretches'
              WHEN regexp_full_match(file_name, 'VIAS-NAL[.]F[0-9]{6}') THEN 'types' END AS kind,
         right(file_name, 6) AS digits
  FROM names
  WHERE regexp_full_match(file_name, 'TRAM-NAL[.]F[0-9]{6}') OR regexp_full_match(file_name, 'VIAS-NAL[.]F[0-9]{6}')),
best AS (SELECT kind, arg_max(file_name, file_name) AS file_name, arg_max(lines, file_name) AS lines, max(digits) AS digits
         FROM cands GROUP BY kind),
kinds(kind) AS (VALUES ('stretches'), ('types')),
files AS (
  SELECT k.kind, CASE WHEN b.file_name IS NULL THEN error('no street file of kind ' || k.kind) ELSE b.file_name END AS file_name,
         make_date(2000 + CAST(substr(b.digits, 1, 2) AS INTEGER), CAST(substr(b.digits, 3, 2) AS INTEGER),
                   CAST(substr(b.digits, 5, 2) AS INTEGER)) AS file_date,
         b.lines,
         (SELECT count(DISTINCT digits) = 1 AND count(*) = 2 FROM best) AS dates_agree
  FROM kinds k LEFT JOIN best b ON b.kind = k.kind)
SELECT kind, file_name, file_date, lines, dates_agree FROM files
