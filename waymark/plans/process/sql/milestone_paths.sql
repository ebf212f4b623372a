-- uses: cycle_steps
SELECT ifnull(names, 'none') AS path, count(*) AS cycles, count(*) / sum(count(*)) OVER () AS share,
    names IS NOT DISTINCT FROM orderly AS in_order, ifnull(gaps, 0)::INT AS skipped
FROM (
    SELECT
        string_agg(step, '>' ORDER BY ended, place) FILTER (ended IS NOT NULL) AS names,
        string_agg(step, '>' ORDER BY place) FILTER (ended IS NOT NULL) AS orderly,
        max(place) FILTER (ended IS NOT NULL) - count(ended) AS gaps
    FROM cycle_steps
    GROUP BY sales_stage_id
)
GROUP BY names, orderly, gaps
