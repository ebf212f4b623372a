-- uses: vacancy_skills, latest_vacancies
WITH shares AS (
    SELECT publish_month, skill, count(in_title) AS vacancies, count(in_title) / count(*) AS share
    FROM (
        SELECT job_id, publish_month, unnest((SELECT list(DISTINCT skill) FROM vacancy_skills)) AS skill
        FROM latest_vacancies
    )
    LEFT JOIN vacancy_skills USING (job_id, skill)
    GROUP BY publish_month, skill
)
SELECT s.*, earlier.share AS previous_share, s.share / nullif(earlier.share, 0) AS growth,
    (rank() OVER (PARTITION BY s.publish_month ORDER BY s.vacancies DESC))::INT AS demand_rank
FROM shares s
LEFT JOIN shares earlier ON earlier.skill = s.skill AND earlier.publish_month = s.publish_month - INTERVAL 1 MONTH
