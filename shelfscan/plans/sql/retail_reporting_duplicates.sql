-- Reporting keys held by several active rows.
SELECT submitter, store_id, week_end, submitted_at, category_id, count(*) AS copies,
       (count(DISTINCT own_reported) > 1 OR count(DISTINCT other_reported) > 1) AS flags_differ
FROM retail_reporting WHERE active
GROUP BY submitter, store_id, week_end, submitted_at, category_id
HAVING count(*) >= 2
