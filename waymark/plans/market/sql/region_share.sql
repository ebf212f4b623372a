-- uses: vacancy_places, latest_vacancies
SELECT
    region,
    count(DISTINCT job_id) AS vacancies,
    vacancies / (SELECT count(*) FROM latest_vacancies) AS share,
    count(DISTINCT job_id) FILTER (lower(trim(work_mode, ' ')) = 'remote') AS remote_vacancies,
    remote_vacancies / vacancies AS remote_share
FROM vacancy_places
JOIN latest_vacancies USING (job_id)
GROUP BY region
