-- uses: landed_elements
WITH sightings (job_id, title, company, location, fetched_at, payload_id, place) AS (
    SELECT job_id, record ->> 'title', record ->> 'company', record ->> 'location', fetched_at, payload_id, place
    FROM landed_elements
    WHERE source = 'global_board' AND job_id IS NOT NULL
    UNION ALL
    SELECT job_id, title, company, location, fetched_at, NULL, NULL FROM job_postings
)
SELECT job_id, title, company, location, min(fetched_at) OVER job AS first_seen, fetched_at AS last_seen,
    CASE count(payload_id) OVER job
        WHEN 0 THEN 'kept'
        WHEN count(*) OVER job THEN 'inserted'
        ELSE 'matched'
    END AS origin
FROM sightings
WINDOW job AS (PARTITION BY job_id)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC, payload_id DESC, place DESC) = 1
