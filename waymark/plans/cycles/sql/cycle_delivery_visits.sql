-- uses: cycle_timeline, product_visits
SELECT sales_stage_id, count(start_time) AS visits, min(start_time) AS first_visit, max(start_time) AS last_visit
FROM cycle_timeline t
LEFT JOIN product_visits v ON v.main_id = t.main_id
    AND start_time > new_signing_date
    AND start_time < ifnull(new_validation_date, 'infinity')
GROUP BY sales_stage_id
