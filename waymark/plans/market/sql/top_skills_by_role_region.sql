-- uses: vacancy_skills, vacancy_roles, vacancy_places
WITH offers AS (
    SELECT *, count(*) OVER (PARTITION BY role, region) AS total
    FROM (SELECT DISTINCT job_id, role, region FROM vacancy_roles JOIN vacancy_places USING (job_id))
)
SELECT role, region, skill, count(*) AS vacancies, count(*) / total AS share,
    (row_number() OVER (PARTITION BY role, region ORDER BY count(*) DESC, skill))::INT AS skill_rank
FROM offers
JOIN vacancy_skills USING (job_id)
GROUP BY role, region, skill, total
QUALIFY skill_rank <= 5
