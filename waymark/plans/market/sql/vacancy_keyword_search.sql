-- uses: latest_vacancies
SELECT job_id, title, company, count(*) AS hits, bool_or(is_title) AS in_title
FROM (
    SELECT job_id, is_title, unnest(string_split_regex(lower(text), '[^\pL\p{Nd}+#]+')) AS word
    FROM (
        SELECT job_id, true AS is_title, title AS text FROM latest_vacancies
        UNION ALL SELECT job_id, false, unnest(tags) FROM latest_vacancies
        UNION ALL SELECT job_id, false, regexp_replace(description, '<[^>]*>|&[A-Za-z0-9#]+;', ' ', 'g')
        FROM latest_vacancies
    )
)
JOIN latest_vacancies USING (job_id)
WHERE word = 'data'
GROUP BY ALL
