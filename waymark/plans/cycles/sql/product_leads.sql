-- uses: local_stages, document_fields
SELECT a.main_id, a.project_id, a.customer_id, macro_id, stage_id AS sales_stage_id, s.local_at AS sales_creation_date
FROM document_fields d
JOIN local_stages s USING (stage_id)
JOIN crm_main a USING (macro_id)
WHERE (s.type, d.doc_type, d.request) = ('postSales', 'documentation', 'newProduct')
