-- Stores per category by the month of their first submission after the cutoff.
WITH {config_ctes}, {scope_cte}, {mm_cte},
history AS (SELECT * FROM store_attribute),
retail AS (SELECT * FROM retail_reporting),
{status_ctes}
SELECT f.category_id, m.code AS period_code, min(m.start_at) AS period_start,
       count(DISTINCT f.store_id) AS stores
FROM fs f LEFT JOIN mm m ON f.first_submitted_at BETWEEN m.start_at AND m.end_at
WHERE f.store_id IS NOT NULL
GROUP BY f.category_id, m.code
