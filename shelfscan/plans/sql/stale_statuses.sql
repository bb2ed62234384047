-- Versions valid at the run date whose store and category get no status from a refresh.
WITH {config_ctes}, {scope_cte}, {mm_cte},
history AS (SELECT * FROM store_attribute),
retail AS (SELECT * FROM retail_reporting),
{status_ctes}
SELECT row_id, store_id, category_id, attribute_value AS status, valid_from,
       CASE WHEN category_id NOT IN (SELECT category_id FROM scope) THEN 'out_of_scope'
            WHEN NOT EXISTS (SELECT 1 FROM fs WHERE fs.store_id = cur.store_id AND fs.category_id = cur.category_id)
            THEN 'no_submission' ELSE 'unclassified' END AS reason
FROM cur
WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.status IS NOT NULL AND st.store_id = cur.store_id AND st.category_id = cur.category_id)
