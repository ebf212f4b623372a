SELECT project_id, contract_id, attributes, billing_status, created_at AS updated_at
FROM crm_project_history
QUALIFY row_number() OVER (
    PARTITION BY project_id ORDER BY created_at DESC, contract_id DESC, attributes DESC, billing_status DESC
) = 1
