-- uses: cycle_timeline
SELECT
    sales_stage_id,
    macro_id,
    row_number() OVER customer AS cycle_number,
    lag(sales_stage_id) OVER customer AS previous_stage_id,
    (sales_creation_date::DATE - lag(sales_creation_date::DATE) OVER customer)::INT AS days_since_previous,
    (
        SELECT count(*)
        FROM cycle_timeline o
        WHERE o.macro_id = t.macro_id AND o.new_signing_date < t.sales_creation_date
    ) AS signed_before
FROM cycle_timeline t
WINDOW customer AS (PARTITION BY macro_id ORDER BY sales_creation_date, sales_stage_id)
