-- uses: cycle_timeline
SELECT
    date_trunc('month', sales_creation_date)::DATE AS cohort_month,
    count(*) AS cycles,
    count(new_creport_date) AS called,
    count(new_signing_date) AS signed,
    count(new_schedule_date) AS scheduled,
    count(delivery_start) AS delivered,
    count(new_validation_date) AS validated,
    count(new_completion_date) AS completed,
    count(new_termination_date) AS terminated,
    count(*) FILTER (NOT new_has_interest) AS not_interested,
    signed / cycles AS signing_rate,
    completed / cycles AS completion_rate
FROM cycle_timeline
GROUP BY cohort_month
