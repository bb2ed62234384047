-- Stores reporting each category per week.
WITH s AS (
  SELECT category_id, CAST(week_end AS DATE) AS week, store_id,
         bool_or(own_reported) AS own, bool_or(other_reported) AS other
  FROM retail_reporting
  WHERE active AND store_id IS NOT NULL AND week_end IS NOT NULL
  GROUP BY category_id, CAST(week_end AS DATE), store_id
)
SELECT category_id, week, count(*) AS stores, count(*) FILTER (WHERE own) AS own_stores,
       count(*) FILTER (WHERE other) AS other_stores,
       count(*) FILTER (WHERE own AND other) AS both_stores
FROM s GROUP BY category_id, week
