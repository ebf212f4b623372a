SELECT doc_type, date_trunc('month', first_at)::DATE AS approval_month, count(*) AS documents,
    count(*) FILTER (approvals > 1) AS reapproved,
    avg(shift) FILTER (approvals > 1) AS mean_shift_hours, max(shift) FILTER (approvals > 1) AS max_shift_hours
FROM crm_docs
JOIN (
    SELECT doc_id, count(DISTINCT created_at) AS approvals, min(created_at) AS first_at,
        (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 3.6e9 AS shift
    FROM crm_status
    WHERE type = 'document_approval'
    GROUP BY doc_id
) USING (doc_id)
WHERE doc_type IN ('callReport', 'signing', 'schedule', 'validation', 'completion')
GROUP BY ALL
