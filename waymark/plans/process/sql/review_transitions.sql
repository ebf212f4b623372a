WITH events AS (
    SELECT DISTINCT doc_id, type, epoch_us(created_at) AS micros,
        list_position(
            ['document_submission', 'document_review', 'document_rejection', 'document_approval'], type
        ) AS place
    FROM crm_status
    WHERE place IS NOT NULL
),
steps AS (
    SELECT doc_id, type AS from_type, lead(type) OVER log AS to_type, (lead(micros) OVER log - micros) / 3.6e9 AS hours
    FROM events
    WINDOW log AS (PARTITION BY doc_id ORDER BY micros, place)
)
SELECT ifnull(doc_type, 'unknown') AS doc_type, from_type, to_type, count(*) AS transitions,
    count(DISTINCT doc_id) AS documents, avg(hours) AS mean_hours
FROM steps
JOIN crm_docs USING (doc_id)
WHERE to_type IS NOT NULL
GROUP BY 1, 2, 3
