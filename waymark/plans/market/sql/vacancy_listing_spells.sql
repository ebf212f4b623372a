-- uses: daily_listings
WITH marked AS (
    SELECT job_id, fetch_date, fetch_number,
        lag(fetch_number) OVER (PARTITION BY job_id ORDER BY fetch_date) IS DISTINCT FROM fetch_number - 1 AS begins
    FROM daily_listings
),
spells AS (
    SELECT job_id, spell_number, min(fetch_date) AS first_listed, max(fetch_date) AS last_listed,
        count(*)::INT AS fetch_days
    FROM (SELECT *, (sum(begins::INT) OVER (PARTITION BY job_id ORDER BY fetch_date))::INT AS spell_number FROM marked)
    GROUP BY ALL
)
SELECT job_id, spell_number, first_listed, last_listed,
    (SELECT min(fetch_date) FROM daily_listings WHERE fetch_date > last_listed) AS gone_on, fetch_days
FROM spells
