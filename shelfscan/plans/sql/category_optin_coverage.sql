-- For each month start: the opt-ins of that day beside the first submissions.
WITH {config_ctes}, {scope_cte}, {mm_cte},
dates AS (SELECT DISTINCT start_at AS r FROM mm),
fs AS (
  SELECT r.store_id, r.category_id, min(r.submitted_at) AS began
  FROM retail_reporting r JOIN scope s ON r.category_id = s.category_id AND r.submitted_at >= s.cutoff
  WHERE r.active AND r.store_id IS NOT NULL GROUP BY ALL
),
op AS (
  SELECT DISTINCT d.r, e.store_id, s.category_id
  FROM dates d JOIN initiative i ON i.active AND d.r BETWEEN i.end_sell_at AND i.end_at
    AND i.type_id IN (SELECT type_id FROM type_code WHERE active
          AND upper(rtrim(kind)) = 'INITIATIVE' AND upper(rtrim(code)) = '00017')
    AND i.subtype_id IN (SELECT type_id FROM type_code WHERE active
          AND upper(rtrim(kind)) = 'INITIATIVE_SUBTYPE' AND upper(rtrim(code)) = '00015')
  JOIN scope s ON s.company_id = i.company_id
  JOIN store_enrolment e ON e.initiative_id = i.initiative_id AND e.brand_company_id = i.company_id AND e.active
    AND upper(rtrim(e.status)) = 'VALID' AND d.r BETWEEN e.valid_from AND e.valid_to AND e.store_id IS NOT NULL
)
SELECT CAST(d.r AS DATE) AS run_date, c.category_id,
  (SELECT count(*) FROM op WHERE op.r = d.r AND op.category_id = c.category_id) AS opted_in_stores,
  (SELECT count(*) FROM fs WHERE fs.category_id = c.category_id) AS submitting_stores,
  (SELECT count(*) FROM op JOIN fs USING (store_id, category_id)
   WHERE op.r = d.r AND op.category_id = c.category_id) AS both_stores,
  (SELECT count(*) FROM op JOIN fs USING (store_id, category_id)
   WHERE op.r = d.r AND op.category_id = c.category_id AND fs.began <= d.r) AS both_by_run_date
FROM dates d CROSS JOIN (SELECT DISTINCT category_id FROM scope) c
