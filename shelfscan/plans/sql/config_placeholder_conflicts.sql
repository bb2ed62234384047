-- Placeholder ids that are products or serve several (code, role) pairs.
WITH {config_ctes},
uses AS (
  SELECT own_material_id AS material_id, 'own' AS role, code FROM config WHERE own_material_id IS NOT NULL
  UNION ALL
  SELECT other_material_id, 'other', code FROM config WHERE other_material_id IS NOT NULL
),
per_id AS (
  SELECT material_id, count(DISTINCT row(upper(rtrim(code)), role)) AS uses,
         list_sort(list(DISTINCT code) FILTER (WHERE code IS NOT NULL)) AS codes
  FROM uses GROUP BY material_id
),
flagged AS (
  SELECT p.material_id,
         EXISTS (SELECT 1 FROM sku_detail s WHERE s.material_id = p.material_id) AS in_sku,
         p.uses, p.codes
  FROM per_id p
)
SELECT * FROM flagged WHERE in_sku OR uses >= 2
