WITH RECURSIVE entries AS (
    SELECT DISTINCT project_id, contract_id, created_at FROM crm_project_history WHERE contract_id IS NOT NULL
),
debuts AS (
    SELECT * FROM entries QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY created_at, project_id) = 1
),
parents AS MATERIALIZED (
    SELECT d.contract_id, e.contract_id AS parent_contract_id
    FROM debuts d
    LEFT JOIN entries e ON e.project_id = d.project_id AND e.created_at < d.created_at
    QUALIFY row_number() OVER (PARTITION BY d.contract_id ORDER BY e.created_at DESC, e.contract_id DESC) = 1
),
descent AS (
    SELECT *, contract_id AS root_contract_id, 0::BIGINT AS depth FROM parents WHERE parent_contract_id IS NULL
    UNION ALL
    SELECT p.*, root_contract_id, depth + 1 FROM parents p JOIN descent d ON d.contract_id = p.parent_contract_id
)
SELECT * FROM descent
