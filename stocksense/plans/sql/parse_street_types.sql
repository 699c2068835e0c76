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
  FROM kinds k LEFT JOIN best b ON b.kind = k.kind),
stretches_lines AS (
  SELECT l.line_no, array_to_string(list_transform(range(0, octet_length(l.value)),
           lambda i: chr(CAST('0x' || substr(hex(l.value), i * 2 + 1, 2) AS INTEGER))), '') AS text
  FROM street_lines l JOIN files f ON f.file_name = l.file_name AND f.kind = 'stretches'),
stretches AS (
  SELECT NULLIF(trim(substr(text, 1, 2)), '') AS bland,
         NULLIF(trim(substr(text, 3, 3)), '') AS local_council_code,
         (CAST(try_strptime(NULLIF(trim(substr(text, 62, 8)), ''), '%Y%m%d') AS TIMESTAMP) AT TIME ZONE 'Europe/Paris') AS ine_modification_date,
         NULLIF(trim(substr(text, 79, 7)), '') AS cun,
         NULLIF(trim(substr(text, 111, 25)), '') AS town_name,
         CAST(NULLIF(trim(substr(text, 161, 5)), '') AS INTEGER) AS street_code,
         NULLIF(trim(substr(text, 166, 25)), '') AS street_name,
         NULLIF(trim(substr(text, 258, 5)), '') AS zip_code,
         NULLIF(trim(substr(text, 263, 1)), '') AS numbering_type,
         CAST(NULLIF(trim(substr(text, 264, 4)), '') AS INTEGER) AS initial_number,
         NULLIF(trim(substr(text, 268, 1)), '') AS initial_letter,
         CAST(NULLIF(trim(substr(text, 269, 4)), '') AS INTEGER) AS end_number,
         NULLIF(trim(substr(text, 273, 1)), '') AS end_letter
  FROM stretches_lines
  WHERE CASE WHEN length(text) = 273 AND regexp_full_match(text, '(?s)^[0-9]{5}.{8}[0-9]{17}.{17}[0-9]{5}.[0-9]{4}.{4}[0-9]{8} .{8}[0-9]{7}.{75}[0-9]{5}.{25}[0-9]{5}.{62}[0-9]{10}.[0-9]{4}.$') THEN TRUE
             ELSE error('malformed fixed-width line') END),
types_lines AS (
  SELECT l.line_no, array_to_string(list_transform(range(0, octet_length(l.value)),
           lambda i: chr(CAST('0x' || substr(hex(l.value), i * 2 + 1, 2) AS INTEGER))), '') AS text
  FROM street_lines l JOIN files f ON f.file_name = l.file_name AND f.kind = 'types'),
types AS (
  SELECT NULLIF(trim(substr(text, 1, 2)), '') AS bland,
         NULLIF(trim(substr(text, 3, 3)), '') AS local_council_code,
         (CAST(try_strptime(NULLIF(trim(substr(text, 14, 8)), ''), '%Y%m%d') AS TIMESTAMP) AT TIME ZONE 'Europe/Paris') AS ine_modification_date,
         CAST(NULLIF(trim(substr(text, 23, 5)), '') AS INTEGER) AS street_code,
         NULLIF(trim(substr(text, 28, 5)), '') AS street_type,
         CAST(NULLIF(trim(substr(text, 33, 1)), '') AS INTEGER) AS street_type_position,
         NULLIF(trim(substr(text, 34, 50)), '') AS street_name
  FROM types_lines
  WHERE CASE WHEN length(text) = 108 AND regexp_full_match(text, '(?s)^[0-9]{10}.{3}[0-9]{8} [0-9]{5}.{5}[0-9].{75}$') THEN TRUE
             ELSE error('malformed fixed-width line') END)
SELECT * FROM types
