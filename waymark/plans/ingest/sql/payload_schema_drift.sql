-- uses: landed_elements
WITH objects AS (
    SELECT source, fetched_at, record, count(*) OVER (PARTITION BY source) AS total
    FROM landed_elements
    WHERE json_type(record) = 'OBJECT' AND source IN ('global_board', 'regional_board')
)
SELECT
    source,
    member.key AS field,
    CASE
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN member.type = 'VARCHAR' THEN 'string'
        ELSE lower(member.type)
    END AS json_type,
    count(*) AS records,
    count(*) / any_value(total) AS share,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM objects, json_each(record) member
GROUP BY 1, 2, 3
