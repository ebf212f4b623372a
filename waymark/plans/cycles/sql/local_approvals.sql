-- Approval events with their time on the local wall clock.
SELECT doc_id, macro_id, created_at, timezone('America/Mexico_City', timezone('UTC', created_at)) AS local_at
FROM crm_status
WHERE type = 'document_approval' AND doc_id IS NOT NULL
