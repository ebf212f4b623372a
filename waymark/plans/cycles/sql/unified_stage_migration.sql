-- uses: lead_stages, delivery_stage_links, first_approvals
WITH stages AS (
    SELECT delivery_stage_id AS stage_id, sales_stage_id, delivery_creation_date FROM delivery_stage_links
    UNION ALL SELECT sales_stage_id, sales_stage_id, NULL FROM lead_stages
),
judged AS (
    SELECT doc_id, stage_id AS old_stage_id, sales_stage_id, doc_type, doc_approved_date AS approved_at,
        CASE
            WHEN sales_stage_id IS NULL THEN 'unlinked'
            WHEN (
                doc_type IN ('schedule', 'validation', 'completion')
                OR doc_type IN ('callReport', 'signing') AND stage_id = sales_stage_id
            ) IS NOT TRUE THEN 'attachment'
            WHEN doc_approved_date IS NULL THEN 'unapproved'
        END AS reason,
        first_value(doc_id) OVER (
            PARTITION BY sales_stage_id, doc_type, reason
            ORDER BY delivery_creation_date NULLS LAST, doc_approved_date, doc_id
        ) AS first_id
    FROM crm_docs
    JOIN stages USING (stage_id)
    LEFT JOIN first_approvals USING (doc_id)
)
SELECT * EXCLUDE (reason, first_id), ifnull(reason, if(doc_id = first_id, 'record', 'duplicate')) AS disposition,
    if(reason IS NULL, first_id, NULL) AS record_doc_id
FROM judged
