-- uses: sales_documents
WITH signed AS (
    SELECT sales_stage_id, new_has_interest, macro_id,
        string_agg(proposal_id, ', ' ORDER BY proposal_id) AS new_proposal_id,
        count(nullif(proposal_id, '')) AS filled, count(DISTINCT proposal_id) AS different, count(proposal_id) AS listed
    FROM sales_documents
    GROUP BY sales_stage_id, new_has_interest, macro_id
    HAVING bool_or(doc_type = 'signing')
),
checked AS (
    SELECT s.*,
        (SELECT count(*) FROM crm_proposals p WHERE p.proposal_id = new_proposal_id) AS proposals,
        (
            SELECT count(*) FROM crm_contracts c WHERE c.proposal_id = new_proposal_id AND c.macro_id = s.macro_id
        ) AS contracts
    FROM signed s
)
SELECT sales_stage_id, new_has_interest, new_proposal_id,
    CASE
        WHEN filled = 0 THEN 'no_id'
        WHEN different > 1 THEN 'several_ids'
        WHEN listed > 1 THEN 'repeated_id'
        WHEN proposals = 0 THEN 'unknown_proposal'
        WHEN contracts = 0 THEN 'no_contract'
        WHEN contracts > 1 THEN 'several_contracts'
    END AS problem
FROM checked
WHERE problem IS NOT NULL
