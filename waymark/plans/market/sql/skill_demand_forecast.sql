-- uses: vacancy_skills
WITH shares AS (
    SELECT day, day - max(day) OVER () AS x, skill, count(in_title) / count(*) AS share
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT skill) FROM vacancy_skills)) AS skill
        FROM (SELECT DISTINCT job_id, fetched_at::DATE AS day FROM job_postings)
    )
    LEFT JOIN vacancy_skills USING (job_id, skill)
    GROUP BY day, skill
),
lines AS (
    SELECT skill, max(day) AS last_day, arg_max(share, day) AS latest_share, count(*) AS points,
        regr_slope(share, x) AS slope, regr_intercept(share, x) AS intercept
    FROM shares
    GROUP BY skill
)
SELECT skill, last_day + ahead AS forecast_date,
    if(points = 1, latest_share, least(1, greatest(0, intercept + slope * ahead))) AS forecast_share, latest_share
FROM (SELECT *, unnest([7, 14, 21, 28]) AS ahead FROM lines)
