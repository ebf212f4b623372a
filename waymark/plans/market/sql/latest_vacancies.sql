-- Each vacancy as last fetched.
SELECT
    *,
    date_trunc('month', ifnull(published_at, min(fetched_at) OVER (PARTITION BY job_id)))::DATE AS publish_month,
    nullif(trim(regexp_replace(lower(company), '[^\pL\p{Nd}+#]+', ' ', 'g')), '') AS employer
FROM job_postings
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC) = 1
