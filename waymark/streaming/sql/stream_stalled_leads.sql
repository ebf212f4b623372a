-- uses: lead_stages
WITH activity AS (
    SELECT DISTINCT sales_stage_id, created_at AS quiet_since,
        min(created_at) FILTER (type = 'document_approval' AND doc_type = 'signing')
            OVER (PARTITION BY sales_stage_id) AS signed_at
    FROM crm_status
    JOIN crm_docs USING (doc_id)
    JOIN lead_stages ON sales_stage_id = stage_id
)
SELECT sales_stage_id, quiet_since,
    lead(quiet_since) OVER (PARTITION BY sales_stage_id ORDER BY quiet_since) AS resumed_at
FROM activity
QUALIFY quiet_since < ifnull(signed_at, 'infinity') AND ifnull(resumed_at, '2023-01-01') > quiet_since + INTERVAL 14 DAY
