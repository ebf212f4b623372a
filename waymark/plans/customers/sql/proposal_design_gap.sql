-- uses: cycle_table
SELECT
    date_trunc('month', new_signing_date)::DATE AS signing_month,
    count(*) AS cycles,
    count(*) FILTER (gap > 0) AS design_larger,
    count(*) FILTER (gap = 0) AS design_equal,
    count(*) FILTER (gap < 0) AS design_smaller,
    sum(gap) AS total_gap,
    avg(abs(gap::DOUBLE / nullif(new_proposal_attributes, 0))) AS mean_relative_gap
FROM (SELECT *, new_design_attributes::DECIMAL(19, 2) - new_proposal_attributes AS gap FROM cycle_table)
WHERE gap IS NOT NULL AND new_signing_date IS NOT NULL
GROUP BY ALL
