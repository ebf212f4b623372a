WITH kept AS (
    SELECT project_id, created_at, contract_id, attributes
    FROM crm_project_history
    QUALIFY row_number() OVER (PARTITION BY project_id, created_at ORDER BY contract_id DESC, attributes DESC) = 1
),
marked AS (
    SELECT *,
        row_number() OVER (PARTITION BY project_id ORDER BY created_at)
            - row_number() OVER (PARTITION BY project_id, contract_id, attributes ORDER BY created_at) AS run
    FROM kept
),
runs AS (
    SELECT project_id, contract_id, attributes, run, min(created_at) AS valid_from, count(*) AS entries
    FROM marked
    GROUP BY ALL
)
SELECT project_id, row_number() OVER project AS version, contract_id, attributes, valid_from,
    lead(valid_from) OVER project AS valid_to, entries
FROM runs
WINDOW project AS (PARTITION BY project_id ORDER BY valid_from)
