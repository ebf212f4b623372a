-- uses: vacancy_roles, latest_vacancies
SELECT role, count(*) AS vacancies, count(DISTINCT employer) AS companies,
    count(*) / (SELECT count(*) FROM latest_vacancies) AS share,
    (rank() OVER (ORDER BY count(*) DESC))::INT AS volume_rank
FROM vacancy_roles
JOIN latest_vacancies USING (job_id)
GROUP BY role
