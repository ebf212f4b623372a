-- Each vacancy's last row of each fetch day, with the day's number among all fetch days.
SELECT *, fetched_at::DATE AS fetch_date, dense_rank() OVER (ORDER BY fetched_at::DATE) AS fetch_number
FROM job_postings
QUALIFY row_number() OVER (PARTITION BY job_id, fetched_at::DATE ORDER BY fetched_at DESC) = 1
