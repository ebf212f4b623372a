-- uses: document_fields, lead_stages
SELECT doc_id, sales_stage_id, design_size AS new_design_attributes
FROM document_fields
JOIN lead_stages ON sales_stage_id = stage_id
WHERE doc_type = 'designAttributes'
