WITH texts (job_id, fetched_at, kind, text) AS (
    SELECT job_id, fetched_at, 'place', location FROM job_postings
    UNION SELECT job_id, fetched_at, 'skill', title FROM job_postings
    UNION SELECT job_id, fetched_at, 'skill', unnest(tags) FROM job_postings
    UNION SELECT job_id, fetched_at, 'skill', regexp_replace(description, '<[^>]*>|&[A-Za-z0-9#]+;', ' ', 'g')
    FROM job_postings
),
spaced AS MATERIALIZED (
    SELECT * REPLACE (regexp_replace(' ' || lower(text) || ' ', '[^\pL\p{Nd}+#]+', ' ', 'g') AS text) FROM texts
),
matches AS (
    SELECT job_id, fetched_at, s.kind, label, family
    FROM spaced s
    LEFT JOIN job_terms t ON t.kind = s.kind AND contains(text, ' ' || alias || ' ')
)
SELECT fetched_at::DATE AS fetch_date, ifnull(p.family, 'Unknown') AS region, s.label AS skill,
    count(DISTINCT job_id) AS vacancies
FROM matches p
JOIN matches s USING (job_id, fetched_at)
WHERE p.kind = 'place' AND s.kind = 'skill' AND s.label IS NOT NULL
GROUP BY ALL
