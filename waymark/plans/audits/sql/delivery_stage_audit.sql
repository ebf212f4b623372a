-- uses: delivery_stage_links, delivery_milestones, cycle_timeline
SELECT
    l.delivery_stage_id,
    l.sales_stage_id,
    CASE
        WHEN l.sales_stage_id IS NULL THEN 'no_earlier_lead'
        WHEN m.delivery_stage_id IS NULL THEN 'no_approved_document'
        WHEN t.delivery_stage_id = l.delivery_stage_id THEN 'reported'
        ELSE 'superseded'
    END AS outcome,
    if(
        outcome = 'superseded',
        (m.new_schedule_date IS NOT NULL AND t.new_schedule_date IS NULL)::INT
            + (m.new_validation_date IS NOT NULL AND t.new_validation_date IS NULL)::INT
            + (m.new_completion_date IS NOT NULL AND t.new_completion_date IS NULL)::INT
            + (m.new_termination_date IS NOT NULL AND t.new_termination_date IS NULL)::INT,
        0
    ) AS hidden_milestones
FROM delivery_stage_links l
LEFT JOIN delivery_milestones m ON m.delivery_stage_id = l.delivery_stage_id
LEFT JOIN cycle_timeline t ON t.sales_stage_id = l.sales_stage_id
