-- uses: cycle_steps, cycle_timeline
SELECT date_trunc('quarter', sales_creation_date)::DATE AS cohort_quarter, step, count(*) AS cycles,
    count(*) FILTER (days < 0) AS negative_cycles, avg(days) AS mean_days,
    quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM (
    SELECT sales_creation_date, step, ended::DATE - started::DATE AS days FROM cycle_steps
    UNION ALL
    SELECT sales_creation_date, 'total', new_completion_date::DATE - sales_creation_date::DATE FROM cycle_timeline
)
WHERE days IS NOT NULL
GROUP BY ALL
