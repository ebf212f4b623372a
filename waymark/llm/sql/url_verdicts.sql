WITH rules (verdict, site, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
),
parsed AS (
    SELECT page_id, regexp_extract(ifnull(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts,
        translate(parts['host'], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        parts['path'] AS path
    FROM pages
)
SELECT page_id, host, path, site || prefix AS rule, ifnull(verdict, 'allow') AS verdict
FROM parsed
LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
