-- uses: vacancy_source_merge, cross_board_duplicates
WITH listings AS MATERIALIZED (
    SELECT source, global_job_id IS NOT NULL AS is_copy,
        if(is_copy, 'global_board ' || global_job_id, source || ' ' || job_id) AS opening,
        regexp_replace(' ' || lower(title) || ' ', '[^\pL\p{Nd}+#]+', ' ', 'g') AS title,
        regexp_replace(' ' || lower(location) || ' ', '[^\pL\p{Nd}+#]+', ' ', 'g') AS location
    FROM vacancy_source_merge
    LEFT JOIN cross_board_duplicates ON source = 'regional_board' AND job_id = regional_job_id
),
roles AS (
    SELECT opening, bool_and(source = 'regional_board') AS is_regional, bool_or(is_copy) AS is_on_both,
        ifnull(
            first(label ORDER BY instr(title, ' ' || alias || ' '), len(string_split(alias, ' ')) DESC, alias), 'Other'
        ) AS own_role,
        count(*) OVER () AS total
    FROM listings
    LEFT JOIN job_terms ON kind = 'role' AND NOT is_copy AND contains(title, ' ' || alias || ' ')
    GROUP BY opening
),
places AS (
    SELECT opening, label, family
    FROM listings
    JOIN job_terms ON kind = 'place' AND contains(location, ' ' || alias || ' ')
),
cells AS (
    SELECT *, unnest(['role', 'region', 'place', 'role_region', 'role_place']) AS grain
    FROM roles
    LEFT JOIN places USING (opening)
)
SELECT grain, if(grain LIKE 'role%', own_role, 'All') AS role,
    if(grain = 'role', 'All', ifnull(if(grain LIKE '%region', family, label), 'Unknown')) AS area,
    count(DISTINCT opening) AS openings, count(DISTINCT opening) FILTER (is_regional) AS regional_only,
    count(DISTINCT opening) FILTER (is_on_both) AS on_both, count(DISTINCT opening) / any_value(total) AS share
FROM cells
GROUP BY ALL
