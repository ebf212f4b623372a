-- The waits whose percentiles approx_approval_wait estimates.
SELECT ifnull(doc_type, 'unknown') AS doc_type, date_trunc('quarter', approved)::DATE AS approval_quarter,
    list_sort(list((epoch_us(approved) - epoch_us(submitted)) / 3.6e9)) AS hours
FROM crm_docs
JOIN (
    SELECT doc_id, min(created_at) FILTER (type = 'document_submission') AS submitted,
        min(created_at) FILTER (type = 'document_approval') AS approved
    FROM crm_status
    GROUP BY doc_id
) USING (doc_id)
WHERE approved >= submitted
GROUP BY 1, 2
