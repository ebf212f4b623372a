-- uses: cycle_timeline, sales_milestones, previous_attributes, design_attributes, customer_fields
WITH smallest_designs AS (
    SELECT sales_stage_id, min(new_design_attributes) AS designed FROM design_attributes GROUP BY ALL
),
first_contracts AS (
    SELECT macro_id, proposal_id AS new_proposal_id, contract_id, active
    FROM crm_contracts
    QUALIFY contract_id = min(contract_id) OVER (PARTITION BY macro_id, proposal_id)
)
SELECT
    main_id, project_id, sales_stage_id, delivery_stage_id,
    format('https://crm.example.com/customers/{}/stages/{}', macro_id, sales_stage_id) AS crm_url,
    customer_id, sales_owner_id, sales_creation_date,
    t.new_creport_date, t.new_signing_date, t.new_schedule_date,
    CAST(delivery_start AS DATE) AS new_delivery_date,
    t.new_validation_date, t.new_completion_date,
    if(new_has_interest, NULL, t.new_creport_date) AS new_not_interested_date,
    new_termination_date, new_proposal_id, original_attributes, new_proposal_attributes,
    designed AS new_design_attributes,
    CAST(CAST(designed AS DECIMAL(19, 2)) - original_attributes AS DECIMAL(19, 2)) AS incremental_needs,
    previous_contract_id,
    contract_id AS new_contract_id,
    active IS TRUE AS new_contract_active,
    new_creport_current_status, new_has_interest,
    new_termination_date IS NOT NULL AS termination_requested
FROM cycle_timeline t
JOIN crm_main USING (main_id, macro_id)
LEFT JOIN sales_milestones USING (sales_stage_id, new_has_interest)
LEFT JOIN smallest_designs USING (sales_stage_id)
LEFT JOIN previous_attributes USING (project_id)
LEFT JOIN first_contracts USING (macro_id, new_proposal_id)
LEFT JOIN customer_fields USING (macro_id)
