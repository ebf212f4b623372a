-- Distances are spelled out, because the built-in edit distance counts bytes rather than characters.
-- uses: latest_vacancies
WITH tags AS (
    SELECT trim(regexp_replace(lower(raw), '[^\pL\p{Nd}+#]+', ' ', 'g')) AS tag, count(DISTINCT job_id) AS vacancies
    FROM (SELECT job_id, unnest(tags) AS raw FROM latest_vacancies)
    GROUP BY tag
),
cuts AS (
    SELECT alias, label, unnest(range(length(alias) + 1)) AS kept
    FROM job_terms
    WHERE kind = 'skill' AND length(alias) >= 4
)
SELECT tag, vacancies, min(label) AS suggested_skill
FROM tags
LEFT JOIN cuts ON left(tag, kept) = left(alias, kept) AND (
    substr(tag, kept + 2) IN (substr(alias, kept + 1), substr(alias, kept + 2))
    OR substr(tag, kept + 1) = substr(alias, kept + 2)
)
WHERE tag != ''
    AND NOT EXISTS (FROM job_terms t WHERE kind = 'skill' AND contains(' ' || tag || ' ', ' ' || t.alias || ' '))
GROUP BY tag, vacancies
