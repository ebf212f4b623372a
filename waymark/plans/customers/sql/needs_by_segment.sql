-- uses: cycle_table, lead_stages, customer_fields
SELECT
    cohort_year,
    ['segment_channel', 'segment', 'channel', 'total'][grouping(own_segment, own_channel) + 1] AS grain,
    ifnull(own_segment, 'all') AS segment,
    ifnull(own_channel, 'all') AS channel,
    count(*) AS cycles,
    count(DISTINCT macro_id) AS customers,
    sum(incremental_needs) AS total_needs,
    avg(incremental_needs)::DOUBLE AS mean_needs,
    median(incremental_needs::DOUBLE) AS median_needs
FROM (
    SELECT year(t.sales_creation_date)::INT AS cohort_year, macro_id, incremental_needs,
        ifnull(segment, 'unknown') AS own_segment, ifnull(channel, 'unknown') AS own_channel
    FROM cycle_table t
    JOIN lead_stages USING (sales_stage_id)
    LEFT JOIN customer_fields USING (macro_id)
    WHERE incremental_needs IS NOT NULL
)
GROUP BY cohort_year, CUBE (own_segment, own_channel)
