-- Scanned ids that are neither products nor placeholders.
WITH {config_ctes},
l AS (SELECT * FROM scan_matched UNION ALL SELECT * FROM scan_unmatched)
SELECT material_id, count(*) AS lines, count(DISTINCT store_id) AS stores,
       count(DISTINCT submitter) AS submitters, min(submitted_at) AS first_seen,
       max(submitted_at) AS last_seen
FROM l
WHERE active AND material_id IS NOT NULL
  AND material_id NOT IN (SELECT material_id FROM sku_detail)
  AND material_id NOT IN (SELECT own_material_id FROM config WHERE own_material_id IS NOT NULL)
  AND material_id NOT IN (SELECT other_material_id FROM config WHERE other_material_id IS NOT NULL)
GROUP BY material_id
