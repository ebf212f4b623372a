-- The counts that approx_active_customers estimates.
WITH activity AS (
    SELECT DISTINCT macro_id, timezone('America/Mexico_City', timezone('UTC', created_at))::DATE AS day
    FROM crm_status
    WHERE macro_id IS NOT NULL
)
SELECT
    activity_date,
    count(DISTINCT macro_id) FILTER (day = activity_date) AS customers_1d,
    count(DISTINCT macro_id) FILTER (day > activity_date - 7) AS customers_7d,
    count(DISTINCT macro_id) AS customers_28d
FROM (SELECT DISTINCT day AS activity_date FROM activity)
JOIN activity ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
