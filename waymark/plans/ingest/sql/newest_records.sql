-- The last record of each vacancy of either board.
-- uses: landed_elements
SELECT *
FROM landed_elements
WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, job_id ORDER BY fetched_at DESC, payload_id DESC, place DESC) = 1
