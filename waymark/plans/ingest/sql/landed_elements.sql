-- One row per element of a page's array, with its id if that is usable.
-- uses: landed_pages
SELECT
    *,
    if(source = 'regional_board', record ->> 'ref', record ->> 'id') AS id_text,
    CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN try_cast(id_text AS BIGINT) END AS job_id
FROM (
    SELECT payload_id, source, fetched_at, generate_subscripts(elements, 1) AS place, unnest(elements) AS record
    FROM landed_pages
)
