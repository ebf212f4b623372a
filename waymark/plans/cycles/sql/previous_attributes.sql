-- uses: local_history, product_leads
SELECT project_id, contract_id AS previous_contract_id, attributes AS original_attributes
FROM local_history h
WHERE EXISTS (FROM product_leads l WHERE l.project_id = h.project_id AND h.local_at < l.sales_creation_date)
QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY created_at DESC, contract_id DESC, attributes DESC) = 1
