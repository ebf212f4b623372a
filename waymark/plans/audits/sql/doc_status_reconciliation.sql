WITH last_events AS (
    SELECT doc_id, type, created_at,
        list_position(['document_approval', 'document_rejection', 'document_submission'], type) AS precedence
    FROM crm_status
    WHERE precedence IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY created_at DESC, precedence) = 1
)
SELECT doc_id, status AS doc_status, type AS last_event_type, created_at AS last_event_at
FROM crm_docs
LEFT JOIN last_events USING (doc_id)
WHERE ifnull(type, 'none') IS DISTINCT FROM CASE status
    WHEN 'approved' THEN 'document_approval'
    WHEN 'rejected' THEN 'document_rejection'
    WHEN 'submitted' THEN 'document_submission'
    WHEN 'resubmitted' THEN 'document_submission'
    WHEN 'draft' THEN 'none'
END
