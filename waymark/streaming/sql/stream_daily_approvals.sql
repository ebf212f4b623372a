-- uses: local_approvals
SELECT local_at::DATE AS approval_date, ifnull(doc_type, 'unknown') AS doc_type,
    count(DISTINCT (doc_id, created_at)) AS approvals
FROM local_approvals
LEFT JOIN crm_docs USING (doc_id)
GROUP BY 1, 2
