-- Each store week as last submitted, one row per material, with its role.
WITH {config_ctes}, {dim_cte},
l AS (
  SELECT submitter, store_id, CAST(week_end AS DATE) AS week, submitted_at, material_id
  FROM (SELECT * FROM scan_matched UNION ALL SELECT * FROM scan_unmatched)
  WHERE active AND submitter IS NOT NULL AND store_id IS NOT NULL AND week_end IS NOT NULL
    AND submitted_at IS NOT NULL
),
kept AS (
  SELECT * FROM l WHERE NOT EXISTS (
    SELECT 1 FROM l n WHERE n.submitter = l.submitter AND n.store_id = l.store_id AND n.week = l.week
      AND n.submitted_at > l.submitted_at)
),
rows AS (SELECT submitter, store_id, week, material_id, submitted_at, count(*) AS lines FROM kept GROUP BY ALL),
role AS (
  SELECT material_id, 1 AS tier, 'product' AS match, own_brand, category_id FROM dim
  UNION ALL SELECT own_material_id, 2, 'placeholder', true, category_id FROM config
  UNION ALL SELECT other_material_id, 2, 'placeholder', false, category_id FROM config
),
roles AS (
  SELECT material_id, match, bool_or(own_brand) AS own_brand,
         coalesce(list_sort(list(DISTINCT category_id) FILTER (category_id IS NOT NULL)), []) AS category_ids
  FROM role r WHERE tier = (SELECT min(tier) FROM role b WHERE b.material_id = r.material_id)
  GROUP BY material_id, match
)
SELECT r.submitter, r.store_id, r.week, r.material_id, r.submitted_at, r.lines,
       coalesce(o.match, 'unknown') AS match, o.own_brand, coalesce(o.category_ids, []) AS category_ids
FROM rows r LEFT JOIN roles o ON o.material_id = r.material_id
