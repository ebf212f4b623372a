-- Pages with their body if it is a JSON object, and their records if it has the board's array.
SELECT
    *,
    CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS page,
    if(source = 'regional_board', json_extract(page, 'results'), json_extract(page, 'jobs')) AS listing,
    CASE WHEN json_type(listing) = 'ARRAY' THEN json_extract(listing, '$[*]') END AS elements
FROM job_payloads
