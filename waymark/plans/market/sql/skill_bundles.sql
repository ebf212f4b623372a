-- uses: vacancy_skills, latest_vacancies
WITH RECURSIVE bundles (job_id, bundle, last_skill, skill_count) AS (
    SELECT job_id, skill, skill, 1 FROM vacancy_skills
    UNION ALL
    SELECT job_id, bundle || ', ' || skill, skill, skill_count + 1
    FROM bundles
    JOIN vacancy_skills USING (job_id)
    WHERE skill > last_skill
    QUALIFY count(*) OVER (PARTITION BY bundle, skill) * 100 >= (SELECT greatest(300, count(*)) FROM latest_vacancies)
)
SELECT bundle, skill_count, count(*) AS vacancies, count(*) / (SELECT count(*) FROM latest_vacancies) AS share
FROM bundles
WHERE skill_count > 1
GROUP BY bundle, skill_count
