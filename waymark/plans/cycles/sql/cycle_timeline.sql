-- uses: product_leads, sales_milestones, delivery_milestones, product_visits
WITH candidates AS (
    SELECT
        sales_stage_id,
        l.macro_id,
        l.main_id,
        d.delivery_stage_id,
        s.new_has_interest IS NOT FALSE AS new_has_interest,
        l.sales_creation_date,
        d.delivery_creation_date,
        s.new_creport_date,
        s.new_signing_date,
        ifnull(d.new_schedule_date, s.new_schedule_date) AS new_schedule_date,
        (
            SELECT min(v.start_time)
            FROM product_visits v
            WHERE v.main_id = l.main_id
                AND v.start_time > s.new_signing_date
                AND v.start_time < coalesce(d.new_validation_date, s.new_validation_date, 'infinity')
        ) AS delivery_start,
        ifnull(d.new_validation_date, s.new_validation_date) AS new_validation_date,
        ifnull(d.new_completion_date, s.new_completion_date) AS new_completion_date,
        d.new_termination_date
    FROM product_leads l
    LEFT JOIN sales_milestones s USING (sales_stage_id)
    LEFT JOIN delivery_milestones d USING (sales_stage_id)
)
SELECT *
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY sales_stage_id
    ORDER BY delivery_creation_date, delivery_start, new_has_interest, delivery_stage_id, main_id
) = 1
