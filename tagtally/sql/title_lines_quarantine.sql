WITH lines AS (
    SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS text, ends_with(line, chr(13)) AS has_cr
    FROM title_lines
),
headers AS (
    SELECT file_name, string_split(text, ',') AS header FROM lines WHERE line_no = 1
),
split AS (
    SELECT l.*, h.header,
           list_transform(string_split(array_to_string(list_transform(string_split(l.text, '"'),
               lambda seg, i: CASE WHEN i % 2 = 0 THEN replace(seg, ',', chr(1)) ELSE seg END), '"'), ','),
               lambda f: replace(f, chr(1), ',')) AS raw_fields,
           regexp_extract(l.text, '^("(?:[^"]|"")*"|[^,]*)', 1) AS raw_first,
           len(l.text) - len(replace(l.text, '"', '')) AS n_quotes
    FROM lines l LEFT JOIN headers h USING (file_name)
),
fielded AS (
    SELECT *, list_transform(raw_fields, lambda f: CASE WHEN len(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
              THEN replace(substr(f, 2, len(f) - 2), '""', '"') ELSE f END) AS fields,
           CASE WHEN len(raw_first) >= 2 AND starts_with(raw_first, '"') AND ends_with(raw_first, '"')
              THEN replace(substr(raw_first, 2, len(raw_first) - 2), '""', '"') ELSE raw_first END AS first_field
    FROM split
),
classified AS (
    SELECT *,
           CASE WHEN line_no = 1 THEN 'header' WHEN text = '' THEN 'blank'
                WHEN first_field = header[1] THEN 'repeated_header'
                WHEN n_quotes % 2 = 1 OR len(fields) <> len(header)
                     OR NOT coalesce(regexp_matches(CASE WHEN list_position(header, 'anime_id') > 0
                                                        THEN fields[list_position(header, 'anime_id')] END,
                                                   '^\s*([+-]?[0-9]+)\s*$'), false) THEN 'rejected'
                ELSE 'accepted' END AS kind,
           CASE WHEN n_quotes % 2 = 1 THEN 'odd_quotes' WHEN len(fields) <> len(header) THEN 'field_count'
                ELSE 'bad_id' END AS reason
    FROM fielded
)
SELECT file_name, line_no, line, reason FROM classified WHERE kind = 'rejected'
