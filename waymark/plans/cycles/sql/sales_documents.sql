-- uses: product_leads, document_fields, first_approvals
SELECT l.sales_stage_id, l.macro_id, d.interest IS DISTINCT FROM 'no' AS new_has_interest,
    d.doc_type, d.status, d.proposal_id, doc_approved_date AS approved
FROM document_fields d
JOIN first_approvals USING (doc_id)
JOIN product_leads l ON l.sales_stage_id = d.stage_id
WHERE d.doc_type IN ('callReport', 'signing', 'schedule', 'validation', 'completion')
