-- uses: term_mentions
SELECT job_id, label AS skill, bool_or(field = 'title') AS in_title, bool_or(field = 'tags') AS in_tags,
    bool_or(field = 'description') AS in_description
FROM term_mentions
WHERE kind = 'skill'
GROUP BY job_id, label
