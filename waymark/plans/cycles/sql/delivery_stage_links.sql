-- uses: local_stages, lead_stages
SELECT d.stage_id AS delivery_stage_id, d.macro_id, d.local_at AS delivery_creation_date,
    l.sales_stage_id, l.sales_creation_date
FROM local_stages d
LEFT JOIN lead_stages l ON l.macro_id = d.macro_id AND l.sales_creation_date < d.local_at
WHERE d.type = 'deliveryStage'
QUALIFY row_number() OVER (PARTITION BY d.stage_id ORDER BY l.sales_creation_date DESC, l.sales_stage_id DESC) = 1
