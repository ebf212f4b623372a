-- uses: cycle_steps, cycle_timeline
SELECT
    sales_stage_id,
    CASE
        WHEN new_completion_date IS NOT NULL THEN 'completed'
        WHEN new_termination_date IS NOT NULL THEN 'terminated'
        WHEN NOT new_has_interest THEN 'not_interested'
        ELSE 'open'
    END AS state,
    ifnull(furthest, 'none') AS furthest_milestone,
    greatest(sales_creation_date, latest) AS last_progress_at,
    if(state = 'open', DATE '2023-01-01' - last_progress_at::DATE, NULL)::INT AS idle_days
FROM cycle_timeline
LEFT JOIN (
    SELECT sales_stage_id, arg_max(step, place) AS furthest, max(ended) AS latest
    FROM cycle_steps
    WHERE ended IS NOT NULL
    GROUP BY sales_stage_id
) USING (sales_stage_id)
