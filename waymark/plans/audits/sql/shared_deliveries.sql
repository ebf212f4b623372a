-- uses: cycle_timeline
SELECT main_id, delivery_start, count(*) AS cycles, count(*) - count(new_validation_date) AS unvalidated_cycles,
    first(sales_stage_id ORDER BY new_signing_date DESC, sales_stage_id DESC) AS likely_stage_id
FROM cycle_timeline
WHERE delivery_start IS NOT NULL
GROUP BY main_id, delivery_start
HAVING cycles > 1
