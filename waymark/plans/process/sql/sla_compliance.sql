-- uses: cycle_steps, cycle_states
SELECT
    date_trunc('month', due)::DATE AS due_month,
    step AS milestone,
    count(*) FILTER (outcome = 'met') AS met,
    count(*) FILTER (outcome = 'late') AS late,
    count(*) FILTER (outcome = 'overdue') AS overdue,
    count(*) FILTER (outcome = 'pending') AS pending,
    met / nullif(met + late + overdue, 0) AS met_rate
FROM (
    SELECT step, started::DATE + [5, 21, 14, 21, 10, 10][place] AS due,
        CASE
            WHEN ended IS NOT NULL THEN if(ended::DATE <= due, 'met', 'late')
            WHEN state = 'open' THEN if(due < DATE '2023-01-01', 'overdue', 'pending')
        END AS outcome
    FROM cycle_steps
    JOIN cycle_states USING (sales_stage_id)
    WHERE started IS NOT NULL
)
WHERE outcome IS NOT NULL
GROUP BY due_month, milestone
