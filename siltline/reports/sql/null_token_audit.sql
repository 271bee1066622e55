WITH written AS (
    SELECT file_name, regexp_extract_all(',' || text, '(?s), *("(?:[^"\\]|\\.?)*|[^,]*)[^,]*', 1) AS tokens
    FROM file_lines
    WHERE dataset IS NOT NULL AND trim(text, ' ') != ''
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1
), spellings AS (
    SELECT *, CASE WHEN f[1] = '"' THEN regexp_replace(f[2:], '\\(["\\])', '\1', 'g') ELSE rtrim(f, ' ') END AS spelling
    FROM (SELECT dataset, file_name, unnest(header) AS column_name, unnest(tokens) AS f
        FROM written JOIN csv_headers USING (file_name))
)
SELECT dataset, column_name, spelling, count(*) AS fields, count(DISTINCT file_name) AS files,
       spelling IN ('', 'NULL', 'null') AS loads_as_null
FROM spellings
WHERE column_name IS NOT NULL
  AND regexp_full_match(lower(trim(spelling, ' ')), '|null|none|nil|nan|na|n/a|unknown|undefined|\\n|-+|[?]+')
GROUP BY dataset, column_name, spelling
