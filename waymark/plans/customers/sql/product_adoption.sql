-- uses: cycle_timeline, customer_fields
WITH first_years AS (
    SELECT macro_id, ifnull(year(min(created_at)), 0)::INT AS first_year
    FROM crm_main
    LEFT JOIN crm_project_history USING (project_id)
    WHERE macro_id IS NOT NULL
    GROUP BY macro_id
)
SELECT ifnull(segment, 'unknown') AS segment, first_year, count(*) AS customers, count(signings) AS with_lead,
    count(*) FILTER (signings > 0) AS buyers, count(*) FILTER (signings > 1) AS repeat_buyers,
    buyers / customers AS adoption_rate
FROM first_years
LEFT JOIN customer_fields USING (macro_id)
LEFT JOIN (SELECT macro_id, count(new_signing_date) AS signings FROM cycle_timeline GROUP BY ALL) USING (macro_id)
GROUP BY 1, 2
