-- uses: latest_vacancies, term_mentions
SELECT v.job_id, title, ifnull(label, 'Other') AS role, ifnull(family, 'Other') AS role_family,
    (count(DISTINCT label) OVER (PARTITION BY v.job_id))::INT AS matched_roles
FROM latest_vacancies v
LEFT JOIN term_mentions m ON m.job_id = v.job_id AND kind = 'role'
QUALIFY row_number() OVER (PARTITION BY v.job_id ORDER BY start, len(string_split(alias, ' ')) DESC, alias) = 1
