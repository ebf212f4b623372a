-- uses: cycle_steps, cycle_timeline, delivery_milestones
WITH events (sales_stage_id, place, event, event_at) AS (
    SELECT sales_stage_id, place, step, ended FROM cycle_steps
    UNION ALL SELECT sales_stage_id, 0, 'created', sales_creation_date FROM cycle_timeline
    UNION ALL SELECT sales_stage_id, 7, 'termination', new_termination_date FROM cycle_timeline
)
SELECT
    sales_stage_id,
    event,
    event_at,
    CASE
        WHEN event = 'delivery' THEN 'deliveries'
        WHEN event = 'termination'
            OR event = 'schedule' AND d.new_schedule_date IS NOT NULL
            OR event = 'validation' AND d.new_validation_date IS NOT NULL
            OR event = 'completion' AND d.new_completion_date IS NOT NULL THEN 'delivery_stage'
        ELSE 'sales_stage'
    END AS recorded_in,
    (row_number() OVER (PARTITION BY sales_stage_id ORDER BY event_at, place))::INT AS event_number
FROM events
JOIN cycle_timeline USING (sales_stage_id)
LEFT JOIN delivery_milestones d USING (sales_stage_id, delivery_stage_id)
WHERE event_at IS NOT NULL
