-- uses: vacancy_roles, vacancy_places, latest_vacancies
WITH offers AS (
    SELECT job_id, publish_month, role, count(*) OVER (PARTITION BY publish_month, role) AS total
    FROM latest_vacancies
    JOIN vacancy_roles USING (job_id)
),
shares AS (
    SELECT publish_month, role, place, count(DISTINCT job_id) AS vacancies, vacancies / total AS share
    FROM offers
    JOIN vacancy_places USING (job_id)
    GROUP BY publish_month, role, place, total
)
SELECT s.*, ifnull(earlier.vacancies, 0) AS previous_vacancies
FROM shares s
LEFT JOIN shares earlier ON earlier.role = s.role
    AND earlier.place = s.place
    AND earlier.publish_month = s.publish_month - INTERVAL 1 MONTH
