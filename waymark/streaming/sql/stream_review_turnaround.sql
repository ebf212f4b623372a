SELECT s.doc_id, s.created_at AS submitted_at, d.type AS decision, d.created_at AS decided_at
FROM crm_status s
LEFT JOIN crm_status d ON d.doc_id = s.doc_id
    AND d.type IN ('document_approval', 'document_rejection')
    AND d.created_at BETWEEN s.created_at AND s.created_at + INTERVAL 14 DAY
WHERE s.type = 'document_submission' AND s.doc_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.doc_id, s.created_at ORDER BY d.created_at, d.type = 'document_rejection') = 1
