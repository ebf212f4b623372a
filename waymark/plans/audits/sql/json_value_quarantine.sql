-- uses: document_fields, customer_fields
SELECT 'crm_docs' AS source_table, doc_id AS row_id, if(body IS NULL, 'invalid_json', 'bad_number') AS problem,
    data AS raw_text
FROM document_fields
WHERE data IS NOT NULL
    AND (body IS NULL OR doc_type = 'designAttributes' AND size_text IS NOT NULL AND design_size IS NULL)
UNION ALL
SELECT 'crm_macros', macro_id, if(body IS NULL, 'invalid_json', 'bad_owner'), attributes
FROM customer_fields
WHERE attributes IS NOT NULL AND (body IS NULL OR owner_text IS NOT NULL AND sales_owner_id IS NULL)
