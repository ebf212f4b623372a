-- uses: product_leads
SELECT DISTINCT sales_stage_id, macro_id, sales_creation_date
FROM product_leads
