-- uses: newest_records
WITH mapped (source, job_id, title, company, location, description, work_mode, published, fetched_at) AS (
    SELECT source, job_id, record ->> 'title', record ->> 'company', record ->> 'location',
        record ->> 'description', record ->> 'work_mode', record ->> 'published_at', fetched_at
    FROM newest_records
    WHERE source = 'global_board'
    UNION ALL
    SELECT source, job_id, record ->> 'headline', record ->> '$.employer.name', record ->> '$.place.country',
        record ->> 'summary', NULL, record ->> 'created', fetched_at
    FROM newest_records
    WHERE source = 'regional_board'
)
SELECT
    * EXCLUDE (published, fetched_at),
    CASE WHEN regexp_matches(published, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d') THEN timezone(
        'UTC', try_cast(published || if(regexp_matches(published[11:], '[Z+-]'), '', 'Z') AS TIMESTAMPTZ)
    ) END AS published_at,
    fetched_at
FROM mapped
