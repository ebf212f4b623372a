SELECT
    source_table,
    loaded_at::DATE AS load_date,
    count(*) AS loaded_rows,
    count(*) FILTER (loaded_at > created_at + INTERVAL 24 HOUR) AS late_rows,
    max(epoch_us(loaded_at) - epoch_us(created_at)) / 3.6e9 AS max_delay_hours,
    min(created_at) AS oldest_created_at,
    max(created_at) AS newest_created_at
FROM (
    SELECT 'crm_stages' AS source_table, created_at, loaded_at FROM crm_stages
    UNION ALL
    SELECT 'crm_status', created_at, loaded_at FROM crm_status
)
GROUP BY ALL
