-- Pay for salaries that consist of nothing but an offer in dollars or euros. Any other with a digit is unreadable here.
-- uses: vacancy_roles, latest_vacancies
SELECT role, if(pay IS NULL, 'unreadable', if(parts['sign'] = '€', 'EUR', 'USD')) AS currency,
    count(*) AS vacancies, avg(pay) AS mean_pay, median(pay) AS median_pay
FROM (
    SELECT
        role,
        regexp_extract(
            replace(lower(salary), ',', ''),
            '^(\$|€|usd )([\d.]+)k?(?: ?- ?\$?([\d.]+)k?)?(/hour| a month)?$',
            ['sign', 'low', 'high', 'period']
        ) AS parts,
        nullif(list_avg([try_cast(parts['low'] AS DOUBLE), try_cast(parts['high'] AS DOUBLE)]), 0)
            * if(salary ILIKE '%k', 1000, 1)
            * CASE parts['period'] WHEN '/hour' THEN 2080 WHEN ' a month' THEN 12 ELSE 1 END AS pay
    FROM latest_vacancies
    JOIN vacancy_roles USING (job_id)
    WHERE regexp_matches(salary, '[0-9]')
)
GROUP BY ALL
