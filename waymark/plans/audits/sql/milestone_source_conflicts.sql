-- uses: cycle_timeline, sales_milestones, delivery_milestones
SELECT
    cohort_quarter,
    milestone,
    count(*) FILTER (in_sales IS NULL AND in_delivery IS NULL) AS unrecorded,
    count(in_sales) FILTER (in_delivery IS NULL) AS sales_only,
    count(in_delivery) FILTER (in_sales IS NULL) AS delivery_only,
    count(*) FILTER (in_sales = in_delivery) AS both_same_day,
    count(*) FILTER (in_sales != in_delivery) AS both_different_days,
    avg(abs(in_sales - in_delivery)) AS mean_gap_days
FROM (
    SELECT
        date_trunc('quarter', t.sales_creation_date)::DATE AS cohort_quarter,
        unnest(['schedule', 'validation', 'completion']) AS milestone,
        unnest([s.new_schedule_date, s.new_validation_date, s.new_completion_date])::DATE AS in_sales,
        unnest([d.new_schedule_date, d.new_validation_date, d.new_completion_date])::DATE AS in_delivery
    FROM cycle_timeline t
    LEFT JOIN sales_milestones s USING (sales_stage_id, new_has_interest)
    LEFT JOIN delivery_milestones d USING (delivery_stage_id)
)
GROUP BY ALL
