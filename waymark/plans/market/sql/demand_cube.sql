-- uses: vacancy_skills, vacancy_roles, vacancy_places
SELECT grouping(own_skill, own_role, own_place)::INT AS grain, ifnull(own_skill, 'All') AS skill,
    ifnull(own_role, 'All') AS role, ifnull(own_place, 'All') AS place, count(DISTINCT job_id) AS vacancies
FROM (
    SELECT job_id, ifnull(skill, 'None') AS own_skill, role AS own_role, place AS own_place
    FROM vacancy_roles
    JOIN vacancy_places USING (job_id)
    LEFT JOIN vacancy_skills USING (job_id)
)
GROUP BY CUBE (own_skill, own_role, own_place)
HAVING vacancies > 0
