-- uses: delivery_stage_links, first_approvals
SELECT delivery_stage_id, delivery_creation_date, sales_stage_id, sales_creation_date, times.* EXCLUDE (stage_id)
FROM delivery_stage_links
JOIN (
    SELECT
        stage_id,
        min(if(doc_type = 'schedule', doc_approved_date, NULL)) AS new_schedule_date,
        min(if(doc_type = 'validation', doc_approved_date, NULL)) AS new_validation_date,
        min(if(doc_type = 'completion', doc_approved_date, NULL)) AS new_completion_date,
        min(if(name = 'Termination', doc_approved_date, NULL)) AS new_termination_date
    FROM crm_docs
    JOIN first_approvals USING (doc_id)
    WHERE doc_type IN ('schedule', 'validation', 'completion', 'custom')
    GROUP BY stage_id
) times ON stage_id = delivery_stage_id
WHERE sales_stage_id IS NOT NULL
