-- uses: vacancy_skills, latest_vacancies
WITH wanted AS (
    SELECT job_id, skill, count(*) OVER (PARTITION BY skill) AS own FROM vacancy_skills
)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS vacancies, vacancies / a.own AS share_of_a,
    vacancies / b.own AS share_of_b, vacancies * (SELECT count(*) FROM latest_vacancies) / (a.own * b.own) AS lift
FROM wanted a
JOIN wanted b ON a.job_id = b.job_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.own, b.own
