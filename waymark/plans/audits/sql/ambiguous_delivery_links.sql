-- uses: delivery_stage_links, lead_stages
SELECT delivery_stage_id, ids[1] AS sales_stage_id, ids[2] AS runner_up_stage_id, len(ids) AS candidates,
    times[1] = times[2] AS tied
FROM (
    SELECT
        delivery_stage_id,
        list(l.sales_stage_id ORDER BY l.sales_creation_date DESC, l.sales_stage_id DESC) AS ids,
        list(l.sales_creation_date ORDER BY l.sales_creation_date DESC) AS times
    FROM delivery_stage_links
    JOIN lead_stages l USING (macro_id)
    WHERE l.sales_creation_date < delivery_creation_date
        AND l.sales_creation_date >= delivery_creation_date - INTERVAL 90 DAY
    GROUP BY delivery_stage_id
)
WHERE len(ids) >= 2
