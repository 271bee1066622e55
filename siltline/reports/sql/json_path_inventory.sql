WITH RECURSIVE nodes AS (
    SELECT row_no, unnest(['basket', 'context']) AS source_column, '$' AS json_path, 0 AS depth,
           unnest([basket_json, context_json]) AS node
    FROM (SELECT *, row_number() OVER () AS row_no FROM checkout_payloads)
    UNION ALL
    SELECT row_no, source_column, json_path || CASE json_type(node) WHEN 'ARRAY' THEN '[]' ELSE '.' || e.key END,
           depth + 1, coalesce(e.value, 'null')
    FROM nodes, json_each(CASE WHEN json_type(node) IN ('ARRAY', 'OBJECT') THEN node END) e
)
SELECT source_column, json_path,
       CASE
           WHEN type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
           WHEN type = 'VARCHAR' THEN 'string'
           ELSE lower(type)
       END AS value_kind,
       min(depth) AS depth, count(*) AS occurrences, count(DISTINCT row_no) AS row_count
FROM (SELECT *, json_type(node) AS type FROM nodes WHERE node IS NOT NULL)
GROUP BY source_column, json_path, value_kind
