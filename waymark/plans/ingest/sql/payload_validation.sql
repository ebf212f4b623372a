-- uses: landed_pages, landed_elements
SELECT
    payload_id,
    source,
    CASE
        WHEN regexp_full_match(ifnull(body, ''), '[ \t\r\n]*') THEN 'empty'
        WHEN page IS NULL THEN 'not_object'
        WHEN elements IS NULL THEN 'no_job_list'
        ELSE 'ok'
    END AS verdict,
    len(elements) AS records,
    records - ifnull(ids, 0) AS bad_ids,
    records - bad_ids - ifnull(different_ids, 0) AS repeated_ids
FROM landed_pages
LEFT JOIN (
    SELECT payload_id, count(job_id) AS ids, count(DISTINCT job_id) AS different_ids FROM landed_elements GROUP BY ALL
) USING (payload_id)
