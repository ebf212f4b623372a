-- uses: latest_vacancies, term_mentions
SELECT DISTINCT v.job_id, ifnull(label, 'Unknown') AS place, ifnull(family, 'Unknown') AS region
FROM latest_vacancies v
LEFT JOIN term_mentions m ON m.job_id = v.job_id AND kind = 'place'
