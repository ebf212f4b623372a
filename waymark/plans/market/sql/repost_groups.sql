-- uses: latest_vacancies
WITH RECURSIVE openings AS (
    SELECT job_id, employer, nullif(split_part(url, '?', 1), '') AS address,
        nullif(trim(regexp_replace(lower(title), '[^\pL\p{Nd}+#]+', ' ', 'g')), '') AS work,
        nullif(trim(regexp_replace(lower(location), '[^\pL\p{Nd}+#]+', ' ', 'g')), '') AS site
    FROM latest_vacancies
),
linked (job_id, other_id) AS MATERIALIZED (
    SELECT a.job_id, b.job_id FROM openings a JOIN openings b USING (address)
    UNION ALL
    SELECT a.job_id, b.job_id FROM openings a JOIN openings b USING (employer, work, site)
),
reachable (job_id, other_id) AS (
    SELECT job_id, job_id FROM openings
    UNION
    SELECT reachable.job_id, linked.other_id FROM reachable JOIN linked ON linked.job_id = reachable.other_id
)
SELECT job_id, min(other_id) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY job_id
