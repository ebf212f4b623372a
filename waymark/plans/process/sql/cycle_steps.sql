-- One row per cycle and milestone, with the time of the milestone and of the one before it.
-- uses: cycle_timeline
SELECT
    sales_stage_id,
    sales_creation_date,
    unnest(range(1, 7)) AS place,
    unnest(['call_report', 'signing', 'schedule', 'delivery', 'validation', 'completion']) AS step,
    unnest(times[1:6]) AS started,
    unnest(times[2:7]) AS ended
FROM (
    SELECT *, [
        sales_creation_date, new_creport_date, new_signing_date, new_schedule_date, delivery_start,
        new_validation_date, new_completion_date
    ] AS times
    FROM cycle_timeline
)
