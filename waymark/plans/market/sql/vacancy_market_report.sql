-- uses: newest_records
WITH jobs AS (
    SELECT job_id, record FROM newest_records WHERE source = 'global_board'
),
texts (job_id, kind, text) AS (
    SELECT job_id, unnest(['skill', 'role']), record ->> 'title' FROM jobs
    UNION ALL SELECT job_id, 'place', record ->> 'location' FROM jobs
    UNION ALL SELECT job_id, 'skill', unnest(record ->> '$.tags[*]') FROM jobs
    UNION ALL SELECT job_id, 'skill', regexp_replace(record ->> 'description', '<[^>]*>|&[A-Za-z0-9#]+;', ' ', 'g')
    FROM jobs
),
spaced AS MATERIALIZED (
    SELECT job_id, kind, regexp_replace(' ' || lower(text) || ' ', '[^\pL\p{Nd}+#]+', ' ', 'g') AS text FROM texts
),
matches AS (
    SELECT job_id, s.kind, alias, label, family, instr(text, ' ' || alias || ' ') AS start
    FROM spaced s
    LEFT JOIN job_terms t ON t.kind = s.kind AND contains(text, ' ' || alias || ' ')
),
labels (job_id, dimension, label) AS (
    SELECT job_id, 'skill', label FROM matches WHERE kind = 'skill' AND label IS NOT NULL
    UNION ALL SELECT job_id, 'place', ifnull(label, 'Unknown') FROM matches WHERE kind = 'place'
    UNION ALL SELECT job_id, 'region', ifnull(family, 'Unknown') FROM matches WHERE kind = 'place'
    UNION ALL SELECT job_id, 'role',
        ifnull(first(label ORDER BY start, len(string_split(alias, ' ')) DESC, alias), 'Other')
    FROM matches WHERE kind = 'role' GROUP BY job_id
)
SELECT dimension, label, count(DISTINCT job_id) AS vacancies, vacancies / (SELECT count(*) FROM jobs) AS share,
    (rank() OVER (PARTITION BY dimension ORDER BY count(DISTINCT job_id) DESC))::INT AS demand_rank
FROM labels
GROUP BY dimension, label
