-- uses: local_approvals
SELECT
    stage_id,
    type AS stage_type,
    min(local_at) FILTER (place = 1) AS call_report_at,
    min(local_at) FILTER (place = 2) AS signing_at,
    min(local_at) FILTER (place = 3) AS schedule_at,
    min(local_at) FILTER (place = 4) AS validation_at,
    min(local_at) FILTER (place = 5) AS completion_at,
    arg_max(doc_type, place) AS furthest_doc_type
FROM local_approvals
JOIN (
    SELECT *, list_position(['callReport', 'signing', 'schedule', 'validation', 'completion'], doc_type) AS place
    FROM crm_docs
) USING (doc_id)
JOIN crm_stages USING (stage_id)
WHERE place IS NOT NULL AND type IN ('postSales', 'deliveryStage')
GROUP BY stage_id, type
