-- uses: sales_documents
SELECT
    sales_stage_id,
    new_has_interest,
    string_agg(proposal_id, ', ' ORDER BY proposal_id) AS new_proposal_id,
    min(attributes) AS new_proposal_attributes,
    min(if(doc_type = 'callReport', status, NULL)) AS new_creport_current_status,
    min(if(doc_type = 'callReport', approved, NULL)) AS new_creport_date,
    min(if(doc_type = 'signing', approved, NULL)) AS new_signing_date,
    min(if(doc_type = 'schedule', approved, NULL)) AS new_schedule_date,
    min(if(doc_type = 'validation', approved, NULL)) AS new_validation_date,
    min(if(doc_type = 'completion', approved, NULL)) AS new_completion_date
FROM sales_documents
LEFT JOIN crm_proposals USING (proposal_id)
GROUP BY sales_stage_id, new_has_interest
