-- uses: daily_listings
WITH listings AS (
    SELECT job_id, fetch_date, fetch_number, (title, company, location, salary, description, tags) AS content,
        fetch_number = min(fetch_number) OVER (PARTITION BY job_id) AS is_new
    FROM daily_listings
)
SELECT
    max(today.fetch_date) AS fetch_date,
    count(today.job_id) AS listed,
    count(*) FILTER (today.is_new) AS appeared,
    count(*) FILTER (NOT today.is_new AND earlier.job_id IS NULL) AS returned,
    count(*) FILTER (today.job_id IS NULL) AS dropped,
    count(*) FILTER (today.job_id = earlier.job_id AND today.content IS DISTINCT FROM earlier.content) AS edited
FROM listings today
FULL JOIN listings earlier ON earlier.job_id = today.job_id AND earlier.fetch_number + 1 = today.fetch_number
GROUP BY ifnull(today.fetch_number, earlier.fetch_number + 1)
HAVING listed > 0
