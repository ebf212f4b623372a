-- uses: landed_elements
WITH archive AS (
    SELECT job_id, fetched_at, payload_id, place, record ->> 'title' AS title,
        record ->> 'description' AS description, record ->> '$.tags[*]' AS tags
    FROM landed_elements
    WHERE source = 'global_board' AND job_id IS NOT NULL
    UNION ALL SELECT job_id, fetched_at, NULL, NULL, title, description, tags FROM job_postings
),
monthly AS (
    SELECT job_id, date_trunc('month', fetched_at)::DATE AS fetch_month,
        fetch_month = min(fetch_month) OVER (PARTITION BY job_id) AS is_new,
        count(DISTINCT job_id) OVER (PARTITION BY fetch_month) AS total,
        list_concat([title, regexp_replace(description, '<[^>]*>|&[A-Za-z0-9#]+;', ' ', 'g')], tags) AS texts
    FROM archive
    QUALIFY row_number() OVER (
        PARTITION BY job_id, fetch_month ORDER BY fetched_at DESC, payload_id DESC NULLS LAST, place DESC
    ) = 1
),
spaced AS MATERIALIZED (
    SELECT * EXCLUDE texts, regexp_replace(' ' || lower(unnest(texts)) || ' ', '[^\pL\p{Nd}+#]+', ' ', 'g') AS text
    FROM monthly
)
SELECT fetch_month, label AS skill, count(*) AS vacancies, count(*) FILTER (is_new) AS new_vacancies,
    count(*) / total AS share, (rank() OVER (PARTITION BY fetch_month ORDER BY count(*) DESC))::INT AS demand_rank
FROM (
    SELECT DISTINCT job_id, fetch_month, is_new, total, label
    FROM spaced
    JOIN job_terms ON kind = 'skill' AND contains(text, ' ' || alias || ' ')
)
GROUP BY fetch_month, label, total
