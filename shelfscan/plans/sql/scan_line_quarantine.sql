-- Lines the retail load cannot use, with the first reason.
WITH {config_ctes}, {dim_cte},
known AS (
  SELECT material_id FROM dim
  UNION SELECT own_material_id FROM config WHERE own_material_id IS NOT NULL
  UNION SELECT other_material_id FROM config WHERE other_material_id IS NOT NULL
),
l AS (
  SELECT 'scan_matched' AS feed, * FROM scan_matched
  UNION ALL SELECT 'scan_unmatched', * FROM scan_unmatched
),
r AS (
  SELECT l.*, CASE WHEN active IS NOT TRUE THEN 'inactive'
                   WHEN feed = 'scan_unmatched' AND store_id IS NULL THEN 'no_store'
                   WHEN material_id IS NULL OR material_id NOT IN (SELECT material_id FROM known)
                     THEN 'unknown_material' END AS reason
  FROM l
)
SELECT feed, submitter, store_id, week_end, submitted_at, material_id, active, reason
FROM r WHERE reason IS NOT NULL
