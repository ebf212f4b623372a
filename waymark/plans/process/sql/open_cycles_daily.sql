-- uses: cycle_timeline
WITH spans AS (
    SELECT sales_creation_date::DATE AS opens,
        least(new_completion_date, new_termination_date, if(new_has_interest, NULL, new_creport_date))::DATE AS ends,
        if(ends < opens, opens, ends) AS closes
    FROM cycle_timeline
),
calendar AS (
    SELECT unnest(generate_series(min(opens), max(greatest(opens, closes)), INTERVAL 1 DAY))::DATE AS report_date
    FROM spans
)
SELECT
    report_date,
    count(*) FILTER (opens = report_date) AS opened,
    count(*) FILTER (closes = report_date) AS closed,
    count(*) FILTER (closes IS NULL OR closes > report_date) AS still_open
FROM calendar
JOIN spans ON opens <= report_date
GROUP BY report_date
