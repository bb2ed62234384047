-- Opted-in pairs without a qualifying submission.
WITH {config_ctes}, {scope_cte}, {mm_cte},
history AS (SELECT * FROM store_attribute),
retail AS (SELECT * FROM retail_reporting),
{status_ctes}
SELECT o.store_id, o.category_id,
       EXISTS (SELECT 1 FROM retail_reporting r WHERE r.active AND r.store_id = o.store_id
               AND r.category_id = o.category_id) AS any_loaded
FROM op o
WHERE NOT EXISTS (SELECT 1 FROM fs f WHERE f.store_id = o.store_id AND f.category_id = o.category_id)
