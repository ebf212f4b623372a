-- uses: vacancy_skills, latest_vacancies
SELECT skill, count(job_id) AS vacancies, count(job_id) / (SELECT nullif(count(*), 0) FROM latest_vacancies) AS share,
    (rank() OVER (ORDER BY count(job_id) DESC))::INT AS demand_rank
FROM (SELECT DISTINCT label AS skill FROM job_terms WHERE kind = 'skill')
LEFT JOIN vacancy_skills USING (skill)
GROUP BY skill
