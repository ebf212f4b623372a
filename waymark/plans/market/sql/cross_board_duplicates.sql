-- uses: vacancy_source_merge
WITH openings AS (
    SELECT source, job_id, epoch_us(published_at) AS micros,
        nullif(trim(regexp_replace(lower(company), '[^\pL\p{Nd}+#]+', ' ', 'g')), '') AS employer,
        nullif(trim(regexp_replace(lower(title), '[^\pL\p{Nd}+#]+', ' ', 'g')), '') AS work
    FROM vacancy_source_merge
)
SELECT r.job_id AS regional_job_id, first(g.job_id ORDER BY abs(g.micros - r.micros), g.job_id) AS global_job_id,
    count(*) AS matches
FROM openings r
JOIN openings g USING (employer, work)
WHERE r.source = 'regional_board' AND g.source = 'global_board' AND abs(g.micros - r.micros) <= 14 * 86400000000
GROUP BY r.job_id
