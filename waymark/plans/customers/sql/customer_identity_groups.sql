WITH RECURSIVE accounts AS (
    SELECT * FROM crm_main WHERE macro_id IS NOT NULL
),
related (macro_id, other_id) AS MATERIALIZED (
    SELECT a.macro_id, b.macro_id FROM accounts a JOIN accounts b USING (customer_id)
    UNION ALL
    SELECT a.macro_id, b.macro_id FROM accounts a JOIN accounts b USING (project_id)
),
reachable (macro_id, other_id) AS (
    SELECT macro_id, macro_id FROM accounts
    UNION
    SELECT reachable.macro_id, related.other_id FROM reachable JOIN related ON related.macro_id = reachable.other_id
)
SELECT macro_id, min(other_id) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY macro_id
