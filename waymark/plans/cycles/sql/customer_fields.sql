-- Customers with the values read from their JSON.
SELECT
    *,
    body ->> 'segment' AS segment,
    body ->> 'channel' AS channel,
    body ->> 'salesOwner' AS owner_text,
    CASE WHEN regexp_full_match(owner_text, ' *[+-]?[0-9]+ *') THEN try_cast(owner_text AS BIGINT) END AS sales_owner_id
FROM (SELECT *, CASE WHEN try(json_type(attributes)) = 'OBJECT' THEN attributes END AS body FROM crm_macros)
