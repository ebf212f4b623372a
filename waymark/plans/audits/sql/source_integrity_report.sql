WITH checks (checked_column, target) AS (
    VALUES
        ('crm_main.macro_id', 'crm_macros.macro_id'),
        ('crm_stages.macro_id', 'crm_macros.macro_id'),
        ('crm_status.macro_id', 'crm_macros.macro_id'),
        ('crm_contracts.macro_id', 'crm_macros.macro_id'),
        ('crm_docs.stage_id', 'crm_stages.stage_id'),
        ('crm_status.doc_id', 'crm_docs.doc_id'),
        ('crm_contracts.proposal_id', 'crm_proposals.proposal_id'),
        ('crm_project_history.contract_id', 'crm_contracts.contract_id'),
        ('crm_project_history.project_id', 'crm_main.project_id'),
        ('crm_deliveries.main_id', 'crm_main.main_id')
),
cells (place, id) AS (
    SELECT 'crm_macros.macro_id', macro_id::VARCHAR FROM crm_macros
    UNION ALL SELECT 'crm_main.macro_id', macro_id::VARCHAR FROM crm_main
    UNION ALL SELECT 'crm_main.main_id', main_id::VARCHAR FROM crm_main
    UNION ALL SELECT 'crm_main.project_id', project_id::VARCHAR FROM crm_main
    UNION ALL SELECT 'crm_stages.macro_id', macro_id::VARCHAR FROM crm_stages
    UNION ALL SELECT 'crm_stages.stage_id', stage_id::VARCHAR FROM crm_stages
    UNION ALL SELECT 'crm_docs.doc_id', doc_id::VARCHAR FROM crm_docs
    UNION ALL SELECT 'crm_docs.stage_id', stage_id::VARCHAR FROM crm_docs
    UNION ALL SELECT 'crm_status.doc_id', doc_id::VARCHAR FROM crm_status
    UNION ALL SELECT 'crm_status.macro_id', macro_id::VARCHAR FROM crm_status
    UNION ALL SELECT 'crm_proposals.proposal_id', proposal_id FROM crm_proposals
    UNION ALL SELECT 'crm_contracts.contract_id', contract_id::VARCHAR FROM crm_contracts
    UNION ALL SELECT 'crm_contracts.macro_id', macro_id::VARCHAR FROM crm_contracts
    UNION ALL SELECT 'crm_contracts.proposal_id', proposal_id FROM crm_contracts
    UNION ALL SELECT 'crm_project_history.contract_id', contract_id::VARCHAR FROM crm_project_history
    UNION ALL SELECT 'crm_project_history.project_id', project_id::VARCHAR FROM crm_project_history
    UNION ALL SELECT 'crm_deliveries.main_id', main_id::VARCHAR FROM crm_deliveries
)
SELECT
    checked_column,
    count(used.place) AS total_rows,
    count(used.place) - count(used.id) AS null_rows,
    count(used.id) FILTER (known.id IS NULL) AS orphan_rows,
    count(DISTINCT used.id) FILTER (known.id IS NULL) AS orphan_ids
FROM checks
LEFT JOIN cells used ON used.place = checked_column
LEFT JOIN (SELECT DISTINCT * FROM cells) known ON known.place = target AND known.id = used.id
GROUP BY checked_column
