-- uses: landed_elements
SELECT
    nullif(record ->> 'id', '') AS id,
    nullif(record ->> 'url', '') AS url,
    nullif(record ->> 'title', '') AS title,
    nullif(record ->> 'company', '') AS company,
    CASE WHEN json_type(record, 'tags') = 'ARRAY' THEN record ->> '$.tags[*]' END AS tags,
    nullif(record ->> 'job_type', '') AS job_type,
    nullif(record ->> 'work_mode', '') AS work_mode,
    nullif(record ->> 'published_at', '') AS published_at,
    nullif(record ->> 'location', '') AS location,
    nullif(record ->> 'salary', '') AS salary,
    nullif(record ->> 'description', '') AS description
FROM landed_elements
WHERE source = 'global_board' AND json_type(record) = 'OBJECT'
