-- Every alias that occurs in a searched field of a vacancy, with where it first starts.
-- uses: latest_vacancies
WITH texts (job_id, field, text) AS (
    SELECT job_id, 'title', title FROM latest_vacancies
    UNION ALL SELECT job_id, 'location', location FROM latest_vacancies
    UNION ALL SELECT job_id, 'tags', unnest(tags) FROM latest_vacancies
    UNION ALL SELECT job_id, 'description', regexp_replace(description, '<[^>]*>|&[A-Za-z0-9#]+;', ' ', 'g')
    FROM latest_vacancies
),
spaced AS MATERIALIZED (
    SELECT job_id, field, regexp_replace(' ' || lower(text) || ' ', '[^\pL\p{Nd}+#]+', ' ', 'g') AS text FROM texts
)
SELECT job_id, field, job_terms.*, instr(text, ' ' || alias || ' ') AS start
FROM spaced
JOIN job_terms ON contains(text, ' ' || alias || ' ')
WHERE CASE kind WHEN 'skill' THEN field != 'location' WHEN 'role' THEN field = 'title' ELSE field = 'location' END
