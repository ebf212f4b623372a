-- uses: vacancy_source_merge, newest_records, cross_board_duplicates
WITH openings AS (
    SELECT source, job_id, count(*) OVER () AS total,
        list_concat(
            [title, regexp_replace(description, '<[^>]*>|&[A-Za-z0-9#]+;', ' ', 'g')],
            if(source = 'global_board', record ->> '$.tags[*]', NULL)
        ) AS texts
    FROM vacancy_source_merge
    JOIN newest_records USING (source, job_id)
    WHERE source = 'global_board' OR job_id NOT IN (SELECT regional_job_id FROM cross_board_duplicates)
),
spaced AS MATERIALIZED (
    SELECT source, job_id, total,
        regexp_replace(' ' || lower(unnest(texts)) || ' ', '[^\pL\p{Nd}+#]+', ' ', 'g') AS text
    FROM openings
)
SELECT label AS skill, count(*) AS vacancies, count(*) FILTER (source = 'regional_board') AS regional_only,
    count(*) / total AS share, (rank() OVER (ORDER BY count(*) DESC))::INT AS demand_rank
FROM (
    SELECT DISTINCT source, job_id, total, label
    FROM spaced
    JOIN job_terms ON kind = 'skill' AND contains(text, ' ' || alias || ' ')
)
GROUP BY label, total
