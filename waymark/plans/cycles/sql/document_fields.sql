-- Documents with the values read from their JSON.
SELECT
    *,
    body ->> 'type' AS request,
    body ->> 'customerInterested' AS interest,
    trim(body ->> 'ProposalId', ' ') AS proposal_id,
    trim(body ->> 'someAttributes', ' ') AS size_text,
    CASE WHEN regexp_full_match(size_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN try_cast(try_cast(size_text AS DECIMAL(30, 6)) * 10000 AS DECIMAL(18, 2))
    END AS design_size
FROM (SELECT *, CASE WHEN try(json_type(data)) = 'OBJECT' THEN data END AS body FROM crm_docs)
