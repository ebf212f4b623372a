-- uses: vacancy_skills, vacancy_roles
SELECT role, family, skill, count(*) AS vacancies, family_vacancies, count(*) / family_vacancies AS share,
    count(*) FILTER (tools = 1) AS sole_vacancies
FROM (
    SELECT role, family, skill, count(*) OVER (PARTITION BY job_id, family) AS tools,
        count(DISTINCT job_id) OVER (PARTITION BY role, family) AS family_vacancies
    FROM vacancy_skills
    JOIN vacancy_roles USING (job_id)
    JOIN (SELECT DISTINCT label AS skill, family FROM job_terms WHERE kind = 'skill') USING (skill)
)
GROUP BY role, family, skill, family_vacancies
