-- uses: cycle_table
SELECT *, (rank() OVER (PARTITION BY cohort_year ORDER BY signed DESC))::INT AS signed_rank
FROM (
    SELECT
        sales_owner_id,
        year(sales_creation_date)::INT AS cohort_year,
        count(*) AS cycles,
        count(new_signing_date) AS signed,
        count(new_completion_date) AS completed,
        count(*) FILTER (termination_requested) AS terminated,
        count(*) FILTER (new_contract_active) AS active_contracts,
        sum(incremental_needs) FILTER (new_signing_date IS NOT NULL) AS signed_needs,
        median(new_signing_date::DATE - sales_creation_date::DATE) AS median_days_to_sign
    FROM cycle_table
    WHERE sales_owner_id IS NOT NULL
    GROUP BY ALL
)
