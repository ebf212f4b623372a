-- The counts that approx_employers_per_skill estimates.
-- uses: vacancy_skills, vacancy_places, latest_vacancies
SELECT skill, ifnull(p.region, 'All') AS region, count(DISTINCT employer) AS companies
FROM vacancy_skills
JOIN vacancy_places p USING (job_id)
JOIN latest_vacancies USING (job_id)
GROUP BY skill, ROLLUP (p.region)
