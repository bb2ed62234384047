-- Stores that report only other brands since their last own-brand week of a category.
WITH r AS (
  SELECT store_id, category_id, CAST(week_end AS DATE) AS week, own_reported, other_reported
  FROM retail_reporting WHERE active AND store_id IS NOT NULL AND category_id IS NOT NULL
),
o AS (SELECT store_id, category_id, max(week) AS last_own_week FROM r WHERE own_reported GROUP BY ALL)
SELECT o.store_id, o.category_id, o.last_own_week, max(r.week) AS last_other_week,
       count(DISTINCT r.week) AS other_weeks
FROM o JOIN r ON r.store_id = o.store_id AND r.category_id = o.category_id
     AND r.other_reported AND r.week > o.last_own_week
GROUP BY ALL
