-- uses: local_history, product_leads, previous_attributes
SELECT
    l.sales_stage_id,
    l.main_id,
    l.project_id,
    h.created_at AS entry_at,
    h.contract_id AS previous_contract_id,
    h.attributes AS original_attributes,
    h.contract_id IS DISTINCT FROM p.previous_contract_id
        OR h.attributes IS DISTINCT FROM p.original_attributes AS differs
FROM (SELECT DISTINCT * FROM product_leads) l
LEFT JOIN local_history h ON h.project_id = l.project_id AND h.local_at < l.sales_creation_date
LEFT JOIN previous_attributes p ON p.project_id = l.project_id
QUALIFY row_number() OVER (
    PARTITION BY l.sales_stage_id, l.main_id ORDER BY h.created_at DESC, h.contract_id DESC, h.attributes DESC
) = 1
