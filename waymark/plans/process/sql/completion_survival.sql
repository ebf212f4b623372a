-- uses: cycle_timeline, customer_fields
WITH observed AS (
    SELECT ifnull(segment, 'unknown') AS segment, new_completion_date IS NOT NULL AS finished,
        coalesce(new_completion_date, new_termination_date, '2023-01-01')::DATE - new_signing_date::DATE AS days
    FROM cycle_timeline
    LEFT JOIN customer_fields USING (macro_id)
),
completions AS (
    SELECT segment, days, count(*) AS completed FROM observed WHERE finished AND days >= 0 GROUP BY ALL
),
risks AS (
    SELECT segment, days::INT AS elapsed_days,
        (SELECT count(*) FROM observed o WHERE o.segment = c.segment AND o.days >= c.days) AS at_risk, completed
    FROM completions c
)
SELECT *, product(1 - completed / at_risk) OVER (PARTITION BY segment ORDER BY elapsed_days) AS unfinished_share
FROM risks
